WITH pulled AS (
    SELECT * FROM partner_rows
    WHERE coalesce(last_updated_time >= (SELECT max(last_updated_time) FROM partner_rows_prior), true)
), mirror AS (
    SELECT *, if(row_id IN (SELECT row_id FROM partner_rows_prior), 'replaced', 'inserted') AS outcome
    FROM pulled
    UNION ALL
    SELECT *, 'kept' FROM partner_rows_prior ANTI JOIN pulled USING (row_id)
)
SELECT row_id, site_tag, salesperson, impressions, revenue, last_updated_time, outcome FROM mirror
