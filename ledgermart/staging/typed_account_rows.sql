-- Every raw account row, with its numbers and its time typed beside the text.
SELECT
    *,
    try_cast(regexp_extract(credit_limit, '^ *([+-]?\d{1,29}(\.\d+)?) *$', 1) AS DECIMAL(38, 9)) AS typed_limit,
    try_cast(regexp_extract(balance, '^ *([+-]?\d{1,29}(\.\d+)?) *$', 1) AS DECIMAL(38, 9)) AS typed_balance,
    try_cast(regexp_extract(
        created_at, '^ *(\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?) *$', 1
    ) AS TIMESTAMPTZ) AS typed_time
FROM raw_accounts
