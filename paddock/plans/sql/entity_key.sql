-- Composite horse key; a null part nulls it.
SELECT entry_id, delivered_at, horse_name AS horse_name_original, horse_name || producer_name || horse_father || horse_mother AS horse_name FROM race_entries
