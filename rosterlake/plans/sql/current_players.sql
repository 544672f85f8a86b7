-- Each player's latest load, flagged.
SELECT * FROM $flagged_loads WHERE recency = 1
