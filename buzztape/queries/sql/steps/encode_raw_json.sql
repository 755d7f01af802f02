-- The provenance record of each export row.
-- uses: fill_missing
SELECT id, to_json(struct_pack(id, title, score, link := full_link))::VARCHAR AS raw_json FROM fill_missing
