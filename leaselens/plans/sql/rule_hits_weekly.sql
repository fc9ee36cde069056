-- Weekly pre-application rule hits over weeks with cancelled orders on all seven dates, with week-over-week growth.
with weeks as (
  select cast(order_date - (isodow(order_date) - 1) * interval 1 day as date) as week_start
  from (select distinct order_date from {{_funnel_fact}} where status = 13)
  group by 1 having count(*) = 7
), rules(rule) as (values ('pre_01'), ('pre_02'), ('pre_03'), ('pre_04'), ('pre_05'), ('pre_06'), ('pre_07'), ('pre_08'), ('pre_09'), ('pre_10'), ('pre_11'), ('pre_12'), ('pre_13'), ('pre_14')),
wh as (
  select rule, cast(order_date - (isodow(order_date) - 1) * interval 1 day as date) as week_start, sum(hits) as hits from {{pre_reject_hits}} group by 1, 2
), g as (
  select r.rule, w.week_start, coalesce(wh.hits, 0) as hits
  from rules r cross join weeks w left join wh on wh.rule = r.rule and wh.week_start = w.week_start
), l as (
  select *, lag(hits) over (partition by rule order by week_start) as p from g
)
select rule, week_start, cast(hits as bigint) as hits,
  case when p is null then null
       when p = 0 then case when hits > 0 then cast('Infinity' as double) else cast('-Infinity' as double) end
       else cast(hits - p as double) / p end as growth
from l
