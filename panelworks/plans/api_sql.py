"""DuckDB reference queries for the jobs in ``api``."""

from panelworks.plans.shared_sql import CLASSIFIED_RESPONSES, RESPONSE_RECORDS
from panelworks.sources.sandbox import DEMO_CREDENTIALS

REST_SCAN = f"""
WITH {CLASSIFIED_RESPONSES}
SELECT pull_date, count(*) AS pages, count(*) FILTER (http_status <> 200) AS refused_pages,
       min(page) FILTER (http_status <> 200) AS failed_page,
       arg_min(http_status, page) FILTER (http_status <> 200) AS failed_status
FROM judged WHERE NOT superseded GROUP BY 1"""

SIGNED_REST_SCAN = f"""
WITH {CLASSIFIED_RESPONSES}
SELECT pull_date, page, body FROM judged WHERE NOT superseded
QUALIFY bool_and(http_status = 200) OVER (PARTITION BY pull_date)"""

JSON_RECORDS = f"""
WITH {RESPONSE_RECORDS}
SELECT response_id, pull_date, page, item_no, id, tags, time_zone, created_at, profile_url FROM response_records"""

RESPONSE_FILE_RECORDS = f"""
WITH {RESPONSE_RECORDS}
SELECT response_id, item_no, id, tags, time_zone, created_at,
       CASE WHEN json_type(item, '$.links.configuration_parameters') = 'ARRAY'
            THEN json_array_length(item, '$.links.configuration_parameters')::INT END AS parameter_count,
       CASE WHEN json_type(item, '$.devices') = 'ARRAY'
            THEN json_array_length(item, '$.devices')::INT END AS device_count
FROM response_records"""

RESPONSE_QUARANTINE = f"""
WITH {CLASSIFIED_RESPONSES}
SELECT response_id, pull_date, page, verdict,
       CASE WHEN verdict = 'ok' THEN json_array_length(document, '$.participants')::INT END AS record_count,
       superseded
FROM judged"""

PULL_COMPLETENESS = f"""
WITH {RESPONSE_RECORDS},
by_page AS (
    SELECT pull_date, count(*) FILTER (verdict = 'ok') AS usable_pages,
           greatest(max(page), 0) - count(*) FILTER (verdict = 'ok' AND page >= 1) AS missing_pages
    FROM judged WHERE NOT superseded GROUP BY 1),
counted AS (
    SELECT pull_date, item_no, id, count(DISTINCT page) OVER (PARTITION BY pull_date, id) AS pages
    FROM response_records WHERE NOT superseded)
SELECT pull_date, usable_pages, missing_pages, count(item_no) AS records, count(item_no) - count(id) AS missing_ids,
       count(DISTINCT id) AS distinct_ids, count(DISTINCT id) FILTER (pages > 1) AS ids_on_several_pages
FROM by_page LEFT JOIN counted USING (pull_date) GROUP BY ALL"""

_HMAC_PADDED_KEY = DEMO_CREDENTIALS.key.ljust(64, b"\0")
_HMAC_INNER_KEY = bytes(byte ^ 0x36 for byte in _HMAC_PADDED_KEY).hex()
_HMAC_OUTER_KEY = bytes(byte ^ 0x5C for byte in _HMAC_PADDED_KEY).hex()

REQUEST_SIGNATURE_AUDIT = f"""
WITH spelled AS (
    SELECT *, [unicode(letter) FOR letter IN string_split(signed_epoch || nonce, '')] AS codes FROM api_responses),
encoded AS (
    SELECT *, CASE WHEN list_max(codes) < 256
                   THEN array_to_string([printf('%02x', code) FOR code IN codes], '') END AS message
    FROM spelled)
SELECT response_id, http_status, coalesce(regexp_full_match(nonce, '[A-Za-z]{{15}}'), false) AS nonce_ok,
       coalesce(signature = sha256(unhex('{_HMAC_OUTER_KEY}' || sha256(unhex('{_HMAC_INNER_KEY}' || message)))), false)
           AS signature_ok,
       nonce IS NOT NULL AND response_id > min(response_id) OVER (PARTITION BY nonce) AS nonce_reused,
       signed_epoch - epoch_us(date_trunc('second', requested_at)) // 1000000 AS skew_seconds
FROM encoded"""

PAYLOAD_SCHEMA_DRIFT = f"""
WITH {RESPONSE_RECORDS},
objects AS (
    SELECT pull_date, item, count(*) OVER (PARTITION BY pull_date) AS pull_size
    FROM elements WHERE json_type(item) = 'OBJECT'),
entries AS (
    SELECT pull_date, pull_size, unnest(json_keys(item)) AS field, unnest(json_type(item, '$.*')) AS kind
    FROM objects),
counts AS (
    SELECT pull_date, field,
           CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(kind) END AS json_type,
           count(*) AS records, count(*) / any_value(pull_size) AS share
    FROM entries GROUP BY ALL)
SELECT *, pull_date = min(pull_date) OVER (PARTITION BY field, json_type) AS is_new FROM counts"""
