-- uses: record_values
-- The entries of the lists in every record. `texts` has an object's string fields, and `label` is
-- a string entry or a collaborator's name.
SELECT s3_key, line_no, nct_id, type, value,
    regexp_extract(path, '\.(\w+)\[', 1) AS list,
    split_part(path, '.', 1) AS module,
    regexp_extract(path, '\[(\d+)\]', 1)::INTEGER AS place,
    map_from_entries([(field, value ->> field) FOR field IN json_keys(value)
        IF json_type(json_extract(value, field)) = 'VARCHAR']) AS texts,
    nullif(if(list = 'collaborators', texts['name'], text), '') AS label
FROM record_values
WHERE regexp_full_match(path, '\w+Module\.\w+\[\d+\]')
