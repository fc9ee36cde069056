-- Daily funnel of orders created up to 23:59 (cut-off hour 23), transfer terms per day across channels.
with fact as (select * from {{_funnel_fact}} where not excluded and hour(create_time) <= 23),
tb as (
  select order_date,
    count(*) filter (where rejected_exam) as t_pre,
    count(*) filter (where not rejected_exam and auto_reason) as t_auto,
    count(*) filter (where not rejected_exam and not auto_reason) as t_man
  from fact where transferred group by order_date
  having count(*) filter (where not rejected_exam) > 0
), agg as (
  select order_date, count(*) as orders, count(*) filter (where f_applied) as applied,
    count(*) filter (where review_state = 'pre_blocked') as pre_blocked,
    count(*) filter (where is_own and f_auto_reject) as o_auto_reject,
    count(*) filter (where is_own and f_applied and not f_auto_reject) as o_auto_pass,
    count(*) filter (where is_own and review_state = 'manual_reject') as o_manual_reject,
    count(*) filter (where is_own and f_applied and not f_auto_reject and review_state <> 'manual_reject') as o_risk_pass,
    count(*) filter (where is_own and review_state = 'preship_reject') as o_preship_reject,
    count(*) filter (where is_own and review_state = 'cancelled') as cancelled,
    count(*) filter (where is_own and review_state = 'pre_cancelled') as pre_cancelled,
    count(*) filter (where is_own and review_state = 'unreachable') as unreachable,
    count(*) filter (where is_own and review_state = 'pending') as pending,
    count(*) filter (where is_own and f_shipped) as shipped
  from fact group by order_date
), counts as (
  select a.order_date, a.orders, a.applied, a.pre_blocked,
    a.o_auto_reject + coalesce(t.t_auto, 0) as auto_reject,
    a.o_auto_pass + coalesce(t.t_man, 0) + coalesce(t.t_pre, 0) as auto_pass,
    a.o_manual_reject + coalesce(t.t_man, 0) as manual_reject,
    a.o_risk_pass + coalesce(t.t_pre, 0) as risk_pass,
    a.o_preship_reject + coalesce(t.t_pre, 0) as preship_reject,
    a.cancelled, a.shipped, a.pre_cancelled, a.unreachable, a.pending
  from agg a left join tb t using (order_date)
)
select order_date,
  cast(orders as bigint) as orders,
  cast(applied as bigint) as applied,
  cast(pre_blocked as bigint) as pre_blocked,
  cast(pre_cancelled as bigint) as pre_cancelled,
  cast(auto_reject as bigint) as auto_reject,
  cast(auto_pass as bigint) as auto_pass,
  cast(manual_reject as bigint) as manual_reject,
  cast(risk_pass as bigint) as risk_pass,
  cast(preship_reject as bigint) as preship_reject,
  cast(cancelled as bigint) as cancelled,
  cast(unreachable as bigint) as unreachable,
  cast(pending as bigint) as pending,
  cast(shipped as bigint) as shipped,
  pre_blocked / nullif(orders, 0) as block_rate,
  pre_cancelled / nullif(orders, 0) as pre_cancel_rate,
  applied / nullif(orders, 0) as apply_rate,
  auto_reject / nullif(applied, 0) as auto_reject_rate,
  risk_pass / nullif(applied, 0) as risk_pass_rate,
  cancelled / nullif(applied, 0) as cancel_rate,
  unreachable / nullif(applied, 0) as unreachable_rate,
  manual_reject / nullif(applied, 0) as manual_reject_rate,
  preship_reject / nullif(applied, 0) as preship_reject_rate,
  shipped / nullif(applied, 0) as ship_rate,
  shipped / nullif(orders, 0) as order_ship_rate,
  shipped / nullif(auto_pass, 0) as review_conversion
from counts
