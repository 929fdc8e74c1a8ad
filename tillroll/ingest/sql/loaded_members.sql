-- Each loaded key of each object. kind is null where the key is absent.
-- uses: export_objects, loaded_keys
SELECT source, line_no, pos, field, place, (doc -> field) AS member, json_type(member) AS kind
FROM export_objects
JOIN loaded_keys USING (source)
