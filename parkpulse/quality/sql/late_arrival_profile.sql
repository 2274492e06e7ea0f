WITH arrivals AS (
    SELECT fact_table, last_day(happened_on) AS month_end,
           make_timestamp(epoch_us(loaded_at))::DATE AS loaded_on,
           (loaded_on - happened_on)::INTEGER AS waited
    FROM $all_facts
    WHERE happened_on IS NOT NULL
)
SELECT fact_table, month_end,
       count(*) AS row_count,
       count(*) FILTER (loaded_on > month_end + 1) AS rows_after_close,
       list_sort(list(waited))[(row_count * 50 + 99) // 100] AS lag_p50,
       list_sort(list(waited))[(row_count * 99 + 99) // 100] AS lag_p99,
       max(waited) AS lag_max
FROM arrivals
GROUP BY fact_table, month_end
