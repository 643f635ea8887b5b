WITH ranges AS (
    SELECT
        mechanism,
        min(share_mean) - 0.5 * (min(share_mean) = max(share_mean))::INT AS lo,
        max(share_mean) + 0.5 * (min(share_mean) = max(share_mean))::INT AS hi
    FROM current_estimates
    WHERE share_mean IS NOT NULL
    GROUP BY mechanism
), bins AS (
    SELECT
        mechanism, number::INT AS bin_no,
        lo + (hi - lo) * (number - 1) / 30 AS bin_low, lo + (hi - lo) * number / 30 AS bin_high
    FROM ranges, range(1, 31) AS numbers(number)
)
SELECT
    mechanism, bin_no, bin_low, bin_high,
    count(*) FILTER (
        round(share_mean, 9) >= round(bin_low, 9) AND (round(share_mean, 9) < round(bin_high, 9) OR bin_no = 30)
    ) AS n_values
FROM bins JOIN current_estimates USING (mechanism)
GROUP BY ALL
