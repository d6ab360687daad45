-- Jockey and surface joined by an underscore.
SELECT entry_id, delivered_at, coalesce(jockey, 'Nan') || '_' || coalesce(field, 'Nan') AS jockey_field FROM race_entries
