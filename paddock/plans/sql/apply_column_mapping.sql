-- Columns named from the mapping: the stored table itself.
SELECT * FROM race_entries
