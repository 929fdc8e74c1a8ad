-- uses: export_objects
SELECT source, line_no, (doc ->> '/_id/$oid') AS document_id, (doc ->> '/cpg/$id/$oid') AS cpg_id
FROM export_objects
WHERE source <> 'items'
