-- uses: metric_history, adjusted_closes
SELECT run_date, m.code, passes, bought.bar_date AS entry_date, sold.bar_date AS exit_date,
       sold.adj_close / bought.adj_close AS gross_return
FROM metric_history m
ASOF JOIN adjusted_closes bought ON bought.code = m.code AND run_date <= bought.bar_date
ASOF JOIN adjusted_closes sold ON sold.code = m.code AND run_date + 28 <= sold.bar_date
WHERE entry_date <= run_date + 6 AND exit_date <= run_date + 34
