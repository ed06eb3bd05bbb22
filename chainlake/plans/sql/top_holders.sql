WITH holders AS (
    SELECT token_address, account, sum(credit) - sum(debit) AS held
    FROM postings
    WHERE account != '0x' || repeat('0', 40)
    GROUP BY ALL
    HAVING held > 0::BIGNUM
)
SELECT token_address, row_number() OVER (same_token ORDER BY held DESC, account)::INT AS holder_rank, account,
    held::VARCHAR AS balance, held::VARCHAR::DOUBLE / sum(held::VARCHAR::DOUBLE) OVER same_token AS share,
    count(*) OVER same_token AS holder_count
FROM holders
WINDOW same_token AS (PARTITION BY token_address)
QUALIFY holder_rank <= 10
