-- Repayment of the customers taken back by each second-chance strategy, up to 2025-09-14.
with tags as (
  select unnest(['策略241205', '策略241212', '命中自有模型回捞策略', '回捞策略250330命中', '联合拒量订单', '支付宝联合运营']) as tag
), orders as (
  select o.order_id, k.tips from {{own_orders}} o left join {{risk_json_fields}} k on k.order_id = o.order_id where not excluded and not transferred
), named as (
  select order_id, tag as strategy from orders join tags on contains(tips, tag)
  union all
  select order_id, 'none' from orders where not exists (select 1 from tags where contains(tips, tag))
), schedule as (
  select i.*, coalesce(d.is_overdue, false) as late, coalesce(cast(i.refund_date as date) < date '2025-09-14', false) as due
  from {{instalment_dedup}} i join {{overdue_days}} d on d.order_id = i.order_id and d.sort = i.sort
), contracts as (
  select order_id, bool_or(late) as overdue, bool_or(sort = 2 and due) as second, bool_or(sort = 2 and due and late) as second_late,
    coalesce(sum(money) filter (where due), 0) as due_amount, coalesce(sum(real_pay_money) filter (where due), 0) as paid_amount
  from schedule group by order_id
), g as (
  select strategy, count(*) as contracts, count(*) filter (where overdue) as overdue_contracts, count(*) filter (where second) as second_due,
    count(*) filter (where second_late) as second_overdue, sum(due_amount) as due_amount, sum(paid_amount) as paid_amount
  from named join contracts using (order_id) group by strategy
)
select strategy, contracts, overdue_contracts, overdue_contracts / nullif(contracts, 0) as overdue_rate, second_due, second_overdue,
  second_overdue / nullif(second_due, 0) as second_overdue_rate, due_amount, paid_amount,
  cast(paid_amount as double) / nullif(cast(due_amount as double), 0) as collection_rate
from g
