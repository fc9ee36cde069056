-- Share of contracts overdue by order month and channel, as of 2025-09-14.
with latest as (
  select * exclude (rn) from (
    select *, row_number() over (partition by id order by update_time desc) as rn from rental_orders) where rn = 1
), per_order as (
  select order_id, bool_or(coalesce(is_overdue, false)) as any_overdue, max(days_late) as max_days_late
  from {{overdue_days}} group by order_id
)
select strftime(l.create_time, '%Y-%m') as vintage, c.channel, count(*) as contracts,
  count(*) filter (where p.any_overdue) as overdue_contracts,
  (count(*) filter (where p.any_overdue)) / count(*) as overdue_rate,
  avg(case when p.any_overdue then cast(p.max_days_late as double) end) as mean_days_late
from latest l join per_order p on p.order_id = l.id join {{channel_attribution}} c on c.order_id = l.id
group by strftime(l.create_time, '%Y-%m'), c.channel
