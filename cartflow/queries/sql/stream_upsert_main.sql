-- Merging batch by batch ends where one merge of all records does.
FROM ${upsert_newest_wins}
