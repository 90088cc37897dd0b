WITH files AS (
    SELECT site, file_name[:-5] AS category, contains(split_part(content, chr(10), 1), 'materials') AS has_lists,
           [record FOR record IN regexp_extract_all(
               content, '((?:"(?:[^"]|"")*"?)?[^;\n]*?(?:;(?:"(?:[^"]|"")*"?)?[^;\n]*?)*)(?:\r?\n|$)', 1
           ) IF record <> ''][2:] AS records
    FROM catalog_files
    WHERE ends_with(file_name, '.csv') AND regexp_matches(
        content, '^\x{FEFF}?article;title;subtitle;(size_and_fit|more_details;materials);colours;photos(\r?\n|$)')
),
records AS (
    SELECT site, category, has_lists, unnest(range(len(records))) AS item_pos,
           regexp_extract_all(';' || unnest(records), ';((?:"(?:[^"]|"")*"?)?[^;]*)', 1) AS written
    FROM files
),
unquoted AS (
    SELECT *, [nullif(if(starts_with(field, '"'),
                         replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                         || regexp_replace(field, '^"(?:[^"]|"")*"?', ''),
                         field), '') FOR field IN written] AS fields
    FROM records WHERE len(written) = if(has_lists, 7, 6)
)
SELECT site, category, item_pos, fields[1] AS article, fields[2] AS title, fields[3] AS subtitle,
       if(has_lists, string_split(fields[4], ',,,'), NULL) AS more_details,
       if(has_lists, string_split(fields[5], ',,,'), NULL) AS materials,
       if(has_lists, NULL, fields[4]) AS size_and_fit, fields[-2] AS colours,
       coalesce([url FOR url IN string_split(trim(replace(fields[-1], '''', ''), '[]'), ', ') IF url <> ''], []) AS photos
FROM unquoted
