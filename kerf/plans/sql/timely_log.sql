-- The rows that arrived before their day closed.
SELECT * FROM ${closed_log} WHERE NOT late
