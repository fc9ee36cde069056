-- Lateness and payment state of each instalment as of 2025-09-14 00:00.
with sched as (
  select * exclude (rn) from (
    select *, row_number() over (partition by order_id, sort order by refund_date desc nulls last, seq desc) as rn from instalments)
  where rn = 1
), late as (
  select *, case when refund_date is not null then cast(greatest(0, date_diff('day', cast(refund_date as date),
      coalesce(cast(reality_refund_date as date), date '2025-09-14'))) as integer) end as days_late
  from sched
), v as (
  select *, coalesce(money, 0) as due, coalesce(real_pay_money, 0) as paid,
    case when refund_date is null then null
      when (reality_refund_date is null and timestamp '2025-09-14 00:00:00' > refund_date) or reality_refund_date > refund_date then '已逾期'
      else '未逾期' end as overdue
  from sched
)
select order_id, sort, overdue,
  case when paid = 0 then '未还款' when paid = due then '已还清' else '部分还款' end as payment,
  overdue || ',' || case when paid = 0 then '未还款' when paid = due then '已还清' else '部分还款' end as state,
  cast(case when paid <> 0 then due - paid else 0 end as decimal(19, 2)) as discount
from v
