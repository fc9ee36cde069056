-- One representative instalment per order.
with sched as (
  select * exclude (rn) from (
    select *, row_number() over (partition by order_id, sort order by refund_date desc nulls last, seq desc) as rn from instalments)
  where rn = 1
), late as (
  select *, case when refund_date is not null then cast(greatest(0, date_diff('day', cast(refund_date as date),
      coalesce(cast(reality_refund_date as date), date '2025-09-14'))) as integer) end as days_late
  from sched
)
select order_id, sort, refund_date, days_late, coalesce(days_late > 0, false) as is_overdue from (
  select *, row_number() over (partition by order_id order by coalesce(days_late > 0, false) desc, refund_date asc nulls last, sort asc) as rn
  from late) where rn = 1
