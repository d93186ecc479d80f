"""Reports, audits and models over the stored tables.

Functions that take a `history` DataFrame expect the raw table with its stored column names:
`insert_id`, `event_time` and those in `adweir.schema.COLUMN_OF_FIELD`.
"""
