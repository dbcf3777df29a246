-- Every alert row with its codes and first translations.
-- uses: entity_rows
SELECT authority, entity_id, fetch_id AS last_fetch_id,
       nullif(coalesce(alert.cause, 1), 0) AS cause,
       nullif(coalesce(alert.effect, 8), 0) AS effect,
       nullif(coalesce(alert.severity_level, 1), 0) AS severity_level,
       nullif(alert.url.translation[1].text, '') AS url,
       nullif(alert.header_text.translation[1].text, '') AS header_text,
       nullif(alert.description_text.translation[1].text, '') AS description_text,
       nullif(alert.cause_detail.translation[1].text, '') AS cause_detail,
       nullif(alert.effect_detail.translation[1].text, '') AS effect_detail,
       fetched_at AS updated_at, received
FROM entity_rows
WHERE kind = 'alert'
