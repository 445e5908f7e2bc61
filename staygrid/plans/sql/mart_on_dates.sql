-- The mart's rows on two dates.
FROM {mart_digest} WHERE calendar_date IN ('2021-07-12', '2022-07-11')
