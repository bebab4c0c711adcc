SELECT
    transaction_id,
    mcc,
    if(miscased OR contains(cut, chr(10)), NULL, regexp_replace(cut, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))
        AS merchant_name
FROM (
    SELECT
        *,
        regexp_replace(description, '^(Pokupka|Oplata): ', '') AS rest,
        rest = description AND regexp_matches(description, '^(Pokupka|Oplata): ', 'i') AS miscased,
        regexp_replace(rest, '(,| #).*', '', 's') AS cut
    FROM stg_transactions
)
WHERE mcc NOT IN ('UNKNOWN', '4829')
