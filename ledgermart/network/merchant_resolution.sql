WITH RECURSIVE names AS (
    SELECT
        mcc, merchant_name, count(*) AS transaction_count,
        regexp_replace(regexp_replace(lower(merchant_name), '^povernennya: ', ''), '\PL', '', 'g') AS form
    FROM extract_merchants
    WHERE merchant_name <> ''
    GROUP BY mcc, merchant_name
), links AS (
    SELECT mcc, a.merchant_name AS one, b.merchant_name AS other
    FROM names a
    JOIN names b USING (mcc)
    WHERE a.form = b.form AND a.form <> ''
        OR least(length(a.form), length(b.form)) >= 8 AND abs(length(a.form) - length(b.form)) <= 1 AND list_bool_or([
            a.form[:i] = b.form[:i]
                AND (a.form[i + 2:] IN (b.form[i + 1:], b.form[i + 2:]) OR a.form[i + 1:] = b.form[i + 2:])
            FOR i IN range(length(a.form) + 1)
        ])
), connected AS (
    SELECT mcc, merchant_name, transaction_count, merchant_name AS member FROM names
    UNION
    SELECT c.mcc, merchant_name, transaction_count, other
    FROM connected c
    JOIN links l ON l.mcc = c.mcc AND one = member
)
SELECT
    c.mcc, c.merchant_name, c.transaction_count,
    first(member ORDER BY n.transaction_count DESC, member) AS canonical_name,
    count(*) AS group_size
FROM connected c
JOIN names n ON n.mcc = c.mcc AND n.merchant_name = member
GROUP BY c.mcc, c.merchant_name, c.transaction_count
