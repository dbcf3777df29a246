-- uses: last_entity_rows
WITH fields AS (
    SELECT authority, entity_id, unnest(['url', 'header_text', 'description_text']) AS field_name,
           unnest([alert.url.translation, alert.header_text.translation,
                   alert.description_text.translation]) AS versions
    FROM last_entity_rows WHERE kind = 'alert'
)
SELECT authority, entity_id, field_name, (n - 1)::INTEGER AS pos,
       nullif(t.language, '') AS language, nullif(t.text, '') AS text_value,
       NULL::VARCHAR AS image_url, NULL::VARCHAR AS image_media_type
FROM (SELECT *, unnest(versions) AS t, generate_subscripts(versions, 1) AS n FROM fields)
