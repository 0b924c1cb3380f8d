-- DuckDB has no XML parser. A document counts as whole here if it ends by closing its root.
SELECT doc_id, eic, batch_seq, fetched_at,
    regexp_replace(payload, '<(/?)[\w.-]+:', '<\1', 'g') AS xml,
    regexp_extract(xml, '^(?:<\?xml[^>]*>)?\s*<([\w.-]+)', 1) AS root,
    coalesce(root != '' AND root = regexp_extract(xml, '</([\w.-]+)>\s*$', 1), false) AS is_whole
FROM dayahead_docs
