"""Entity resolution for players registered under multiple ids.

Two ids are linked if they have records, in the register or on a team sheet, with the same date of birth,
country and batting hand, and names that match ignoring case, accents, word order and one typo. Weaker matches
need extra evidence: with a typo in a short word or a missing date of birth, the ids must also share a bowling
style and a team. Links are found by grouping on shared match keys, never by pairwise comparison.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.functions.cricket import is_valid_player_id
from creaseline.functions.text import (
    is_null_marker,
    literal,
    matches,
    parse_date,
    strip_whitespace,
)
from creaseline.operators.components import find_member_components
from creaseline.operators.frames import latest
from creaseline.operators.lookup import Lookup, join_lookups
from creaseline.sources.workspace import checkpoint

# In shorter words a one-letter difference often means a different name, and in initials it always does.
MIN_LETTERS_FOR_TYPO = 5
MIN_LETTERS_FOR_TYPO_AMONG_TEAMMATES = 3

_IDENTITY_COLUMNS = (
    "player_name",
    "dob",
    "country_name",
    "batting_hand",
    "bowling_skill",
)
_ACCENTED_CHARS = "".join(
    c
    for c in map(chr, range(0xC0, 0x180))
    if c.islower() and unicodedata.normalize("NFD", c) != c
)
_UNACCENTED_CHARS = "".join(
    unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED_CHARS
)


def _words(text: str) -> str:
    """Return SQL that splits text into sorted, lowercase, unaccented words (empty for a null or null marker)."""
    normalised = rf"regexp_replace(translate(lower({text}), {literal(_ACCENTED_CHARS)}, {literal(_UNACCENTED_CHARS)}), r'\p{{M}}', '')"
    return rf"if(NOT {is_null_marker(text)}, sort_array(regexp_extract_all({normalised}, r'[\p{{L}}\p{{N}}]+', 0)), array())"


def _parse_birth_date(text: str) -> str:
    """Return SQL that parses a date, also accepting unambiguous forms cleaning rejects: ISO dates and trailing times."""
    date_part = f"substring_index({strip_whitespace(text)}, ' ', 1)"
    return f"coalesce({parse_date(date_part)}, if({matches(date_part, r'\d{4}-\d\d-\d\d')}, try_cast({date_part} AS date), NULL))"


def _normalise_records(records: DataFrame) -> DataFrame:
    """Normalise and deduplicate records. ``niche`` is a hash of team and bowling style, or null if there is no team."""
    team_words = _words("team")
    normalised = records.selectExpr(
        "player_id",
        f"string({_parse_birth_date('dob')}) AS born",
        f"xxhash64({_words('country_name')}, '/', {_words('batting_hand')}) AS details",
        f"if(size({team_words}) > 0, xxhash64({team_words}, '/', {_words('bowling_skill')}), NULL) AS niche",
        f"{_words('player_name')} AS words",
    )
    return checkpoint(normalised.distinct())


def _impute_birth_dates(records: DataFrame) -> DataFrame:
    """Return the records with a date of birth, plus imputed records for ids that have no date on any record.

    The date is imputed from records with the same name, ``details`` and ``niche``. With no candidate date it is set
    to ``unknown``, which matches only itself. With conflicting dates the id is dropped to avoid merging two people.
    """
    with_dob = records.filter("born IS NOT NULL")
    missing_dob = (
        records.filter("niche IS NOT NULL")
        .drop("born")
        .join(with_dob, "player_id", "left_anti")
    )
    join_keys = ["details", "niche", "words"]
    dob_ranges = with_dob.groupBy(*join_keys).agg(
        F.min("born").alias("earliest"), F.max("born").alias("latest")
    )
    imputed_dob = F.expr(
        "if(min(earliest) != max(latest), NULL, coalesce(min(earliest), 'unknown')) AS born"
    )
    imputed = (
        missing_dob.join(dob_ranges, join_keys, "left")
        .groupBy("player_id")
        .agg(imputed_dob)
    )
    return with_dob.unionByName(missing_dob.join(imputed.dropna(), "player_id"))


def _build_match_keys(records: DataFrame) -> DataFrame:
    """Generate match keys per id, such that two records share a key if and only if they match.

    Each key hashes ``details`` and the name, with at most one letter deleted from one word, so names that differ by a
    deletion, insertion, substitution or transposition still share a key. A second set of keys also includes ``niche``.
    """
    scopes = f"""stack(2,
        if(born = 'unknown', NULL, 0L), {MIN_LETTERS_FOR_TYPO},
        niche, if(born = 'unknown', {MIN_LETTERS_FOR_TYPO}, {MIN_LETTERS_FOR_TYPO_AMONG_TEAMMATES})
        ) AS (scope, letters)"""
    context_hash = "xxhash64(scope, details, slice(words, 1, place), slice(words, place + 2, size(words))) AS others"
    deletion_positions = (
        "explode(sequence(0, if(length(word) < letters, 0, length(word)))) AS dropped"
    )
    match_key = (
        "xxhash64(others, left(word, dropped - 1) || substr(word, dropped + 1)) AS key"
    )
    return (
        records.selectExpr("*", scopes)
        .filter("scope IS NOT NULL")
        .selectExpr("*", "posexplode(words) AS (place, word)")
        .selectExpr("player_id", "born", "word", "letters", context_hash)
        .selectExpr("*", deletion_positions)
        .selectExpr("player_id", "born", match_key)
    )


def resolve_identities(
    raw_players: DataFrame, raw_player_match: DataFrame
) -> DataFrame:
    """Return one row per player id, with its latest name, its ``person_id`` and that person's id count.

    ``person_id`` is the smallest linked id. A person can't appear twice in one match, so if linked ids share a team
    sheet, the whole group is left unmerged and flagged ``is_ambiguous`` for manual review.
    """
    register_exprs = ("NULL AS team", "true AS registered", "player_sk AS record")
    register = raw_players.selectExpr("player_id", *_IDENTITY_COLUMNS, *register_exprs)
    team_sheets = raw_player_match.selectExpr(
        "player_id", *_IDENTITY_COLUMNS, "player_team", "false", "player_match_sk"
    )
    records = checkpoint(
        register.union(team_sheets)
        .filter(is_valid_player_id("player_id"))
        .groupBy("player_id", *_IDENTITY_COLUMNS, "team", "registered")
        .agg(F.max("record").alias("record"))
    )
    match_keys = checkpoint(
        _build_match_keys(_impute_birth_dates(_normalise_records(records)))
    )
    linked_ids = Lookup.saved(
        find_member_components(match_keys, "player_id", ["born", "key"]).filter(
            "component_size > 1"
        ),
        "player_id",
    )
    person_lookup = linked_ids.by("player_id", person="component", ids="component_size")

    appearances = join_lookups(
        raw_player_match.select("match_id", "player_id"), person_lookup
    ).dropna()
    person_matches = appearances.groupBy("person", "match_id").agg(
        F.expr("min(player_id) != max(player_id) AS clash")
    )
    conflicts = Lookup.saved(
        person_matches.filter("clash").select("person", "clash").distinct(), "person"
    )

    latest_records = latest(records, ["player_id"], ["registered", "record"])
    return join_lookups(
        join_lookups(latest_records, person_lookup),
        conflicts.by("person", clash="clash"),
    ).selectExpr(
        "player_id",
        "trim(player_name) AS player_name",
        "if(clash, player_id, coalesce(person, player_id)) AS person_id",
        "if(clash, 1L, coalesce(ids, 1L)) AS person_ids",
        "clash IS NOT NULL AS is_ambiguous",
    )
