WITH changes AS (
    SELECT symbol, window_start, avg_price - lag(avg_price) OVER (PARTITION BY symbol ORDER BY window_start) AS change
    FROM ${priced_bars} QUALIFY change IS NOT NULL
), histories AS (
    SELECT symbol, window_start, list(greatest(change, 0)) OVER bars AS gains,
           list(greatest(-change, 0)) OVER bars AS losses
    FROM changes WINDOW bars AS (PARTITION BY symbol ORDER BY window_start) QUALIFY len(gains) >= 14
), means AS (
    SELECT symbol, window_start,
           list_reduce([list_avg(gains[:14])] || gains[15:], lambda mean, x: (13 * mean + x) / 14) AS gain,
           list_reduce([list_avg(losses[:14])] || losses[15:], lambda mean, x: (13 * mean + x) / 14) AS loss
    FROM histories
)
SELECT symbol, window_start, 100 * gain / nullif(gain + loss, 0) AS strength FROM means
