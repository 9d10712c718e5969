-- uses: fact_deliveries
SELECT * FROM fact_deliveries
