-- The cleaned customer log, with one image per customer and load time.
WITH chosen AS (
    SELECT *, [
        array_to_string([
            upper(part[1]) || lower(part[2:])
            FOR part IN regexp_extract_all(
                regexp_replace(name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '[^ -]+|[ -]'
            )
        ], '')
        FOR name IN [first_name, last_name]
    ] AS names
    FROM raw_customers
    QUALIFY row_number() OVER (
        PARTITION BY id, _ingested_at
        ORDER BY first_name DESC, last_name DESC, phone_number DESC, status DESC, registration_date DESC,
            _source_system DESC
    ) = 1
)
SELECT
    id AS customer_id,
    names[1] AS first_name,
    names[2] AS last_name,
    regexp_replace(phone_number, '\D', '', 'g') AS phone_number,
    upper(status) AS status,
    try_cast(regexp_extract(registration_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS registration_date,
    _ingested_at,
    _source_system,
    [coalesce(value, '') FOR value IN [chosen.first_name, chosen.last_name, chosen.status]] AS as_landed
FROM chosen
