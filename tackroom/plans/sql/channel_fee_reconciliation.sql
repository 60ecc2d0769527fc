SELECT coalesce(m.year_month, b.year_month) AS year_month, coalesce(m.channel, b.channel) AS channel,
       coalesce(b.statements, 0) AS statements, m.model_fees, b.billed_fees, b.billed_fees - m.model_fees AS difference
FROM (
    SELECT strftime(order_date, '%Y-%m') AS year_month, channel, sum(channel_fee) AS model_fees FROM fct_orders GROUP BY ALL
) m
FULL JOIN (
    SELECT statement_month AS year_month, channel, count(*) AS statements, sum(amount) AS billed_fees
    FROM (
        SELECT *, row_number() OVER (PARTITION BY statement_id
                  ORDER BY _extracted_at DESC, amount DESC, statement_month DESC, channel DESC) AS rn
        FROM (
            SELECT statement_id, statement_month, lower(trim(channel, ' ')) AS channel, _extracted_at,
                   CASE WHEN regexp_full_match(replace(replace(fee_amount, '$', ''), ',', ''), '-?[0-9]+(\.[0-9]+)?')
                        THEN TRY_CAST(replace(replace(fee_amount, '$', ''), ',', '') AS DECIMAL(18,2)) END AS amount
            FROM fee_statements
        )
        WHERE statement_id IS NOT NULL AND channel IS NOT NULL AND amount IS NOT NULL
          AND regexp_full_match(statement_month, '[0-9]{4}-(0[1-9]|1[0-2])')
    ) WHERE rn = 1 GROUP BY ALL
) b ON m.year_month = b.year_month AND m.channel = b.channel
