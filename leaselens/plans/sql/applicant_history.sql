-- Earlier orders of each order's person, and their instalments that were overdue when it was placed.
with latest as (
  select * exclude (rn) from (select *, row_number() over (partition by id order by update_time desc) as rn from rental_orders) where rn = 1
), placed as (
  select o.id, o.create_time as t, r.id_card_num as person from latest o left join renters r on r.id = o.user_id
), before as (
  select a.id, count(b.id) as earlier, count(b.id) filter (where cast(b.t as date) = cast(a.t as date)) as today,
    count(b.id) filter (where date_trunc('month', b.t) = date_trunc('month', a.t)) as month
  from placed a left join placed b on a.person = b.person and (b.t < a.t or b.t = a.t and b.id < a.id) group by a.id
), late as (
  select a.id, count(*) as n, sum(coalesce(i.money, 0)) as amount
  from placed a join placed b on a.person = b.person and (b.t < a.t or b.t = a.t and b.id < a.id)
  join {{instalment_dedup}} i on i.order_id = b.id
  where i.refund_date < a.t and (i.reality_refund_date is null or i.reality_refund_date >= a.t) group by a.id
)
select p.id as order_id, case when person is not null then earlier end as earlier_orders, case when person is not null then today + 1 end as orders_today,
  case when person is not null then month + 1 end as orders_month, case when person is not null then today + 1 >= 5 end as day_limit,
  case when person is not null then month + 1 >= 10 end as month_limit, case when person is not null then coalesce(n, 0) end as overdue_instalments,
  case when person is not null then coalesce(amount, 0) end as overdue_amount
from placed p join before using (id) left join late using (id)
