-- For conversations of one part whose turn numbers don't tie.
WITH turns AS (
    SELECT DISTINCT conv_id, turn, [coalesce(role, 'unknown'), coalesce(text, '')] AS said
    FROM conversations
    WHERE conv_id IS NOT NULL
), chats AS (
    SELECT min(conv_id) AS conv_id, count(*) AS n_copies, turns
    FROM (SELECT conv_id, list(said ORDER BY turn) AS turns FROM turns GROUP BY conv_id)
    GROUP BY turns
), beginnings AS (
    SELECT unnest([turns[:length] FOR length IN range(1, len(turns))]) AS turns FROM chats
)
SELECT conv_id, 0::BIGINT AS part, len(turns) AS n_turns, n_copies,
    array_to_string([
        '<|im_start|>' || regexp_replace(said[1] || chr(10) || said[2], '<(\|im_(start|end)\|>)', '< \1', 'g')
        || '<|im_end|>' || chr(10) FOR said IN turns
    ], '') AS text
FROM chats ANTI JOIN beginnings USING (turns)
