-- Daily channel funnel keeping exam-rejected transfers and pre-ship recoveries at the pre-ship stage,
-- with recoveries under the four base strategy tags and shipments over all orders.
with fact as (select * from {{_funnel_fact}}),
tb as (
  select order_date, channel,
    count(*) filter (where rejected_exam) as t_pre,
    count(*) filter (where not rejected_exam and auto_reason) as t_auto,
    count(*) filter (where not rejected_exam and not auto_reason) as t_man
  from fact where transferred and not excluded group by order_date, channel
  having count(*) filter (where not rejected_exam) > 0
), rec as (
  select *, coalesce(contains(tips, '联合拒量订单') or contains(tips, '支付宝联合运营订单'), false) as joint
  from fact
  where not transferred and not excluded
    and coalesce(contains(tips, '策略241205') or contains(tips, '策略241212') or contains(tips, '命中自有模型回捞策略')
                 or contains(tips, '回捞策略250330命中'), false)
), rb as (
  select order_date, channel,
    count(*) filter (where qvt_risk = '1') as r_auto,
    count(*) filter (where (qvt_risk = '0' or qvt_risk is null) and qvt_result = '1') as r_pre,
    count(*) filter (where not joint and f_shipped) as r_ship
  from rec group by order_date, channel
), base as (
  select order_date, channel, count(*) as orders, count(*) filter (where f_applied) as applied,
    count(*) filter (where review_state = 'pre_blocked') as pre_blocked,
    count(*) filter (where f_shipped) as all_shipped
  from fact where not excluded group by order_date, channel
), own as (
  select order_date, channel,
    count(*) filter (where review_state = 'pre_cancelled') as pre_cancelled,
    count(*) filter (where f_auto_reject) as auto_reject,
    count(*) filter (where f_applied and not f_auto_reject) as auto_pass,
    count(*) filter (where review_state = 'manual_reject') as manual_reject,
    count(*) filter (where f_applied and not f_auto_reject and review_state <> 'manual_reject') as risk_pass,
    count(*) filter (where review_state = 'preship_reject') as preship_reject,
    count(*) filter (where review_state = 'cancelled') as cancelled,
    count(*) filter (where f_applied and not f_auto_reject and review_state = 'status_10') as refunded,
    count(*) filter (where review_state = 'unreachable') as unreachable,
    count(*) filter (where review_state = 'pending') as pending,
    count(*) filter (where f_shipped) as shipped
  from fact where is_own group by order_date, channel
), counts as (
  select b.order_date, b.channel, b.orders, b.applied, b.pre_blocked, o.pre_cancelled,
    o.auto_reject + coalesce(t.t_auto, 0) + coalesce(r.r_auto, 0) as auto_reject,
    o.auto_pass + coalesce(t.t_man, 0) + coalesce(t.t_pre, 0) + coalesce(r.r_pre, 0) as auto_pass,
    o.manual_reject + coalesce(t.t_man, 0) as manual_reject,
    o.risk_pass + coalesce(t.t_pre, 0) + coalesce(r.r_pre, 0) as risk_pass,
    o.preship_reject + coalesce(t.t_pre, 0) + coalesce(r.r_pre, 0) as preship_reject,
    o.cancelled + o.refunded as cancelled, o.unreachable, o.pending, b.all_shipped as shipped
  from own o join base b using (order_date, channel)
  left join tb t using (order_date, channel) left join rb r using (order_date, channel)
)
select order_date, channel, cast(orders as bigint) as orders, cast(applied as bigint) as applied, cast(pre_blocked as bigint) as pre_blocked, cast(pre_cancelled as bigint) as pre_cancelled, cast(auto_reject as bigint) as auto_reject, cast(auto_pass as bigint) as auto_pass, cast(manual_reject as bigint) as manual_reject, cast(risk_pass as bigint) as risk_pass, cast(preship_reject as bigint) as preship_reject, cast(cancelled as bigint) as cancelled, cast(unreachable as bigint) as unreachable, cast(pending as bigint) as pending, cast(shipped as bigint) as shipped,
  pre_blocked / nullif(orders, 0) as block_rate, pre_cancelled / nullif(orders, 0) as pre_cancel_rate,
  applied / nullif(orders, 0) as apply_rate, auto_reject / nullif(applied, 0) as auto_reject_rate,
  risk_pass / nullif(applied, 0) as risk_pass_rate, cancelled / nullif(applied, 0) as cancel_rate,
  unreachable / nullif(applied, 0) as unreachable_rate, manual_reject / nullif(applied, 0) as manual_reject_rate,
  preship_reject / nullif(applied, 0) as preship_reject_rate, shipped / nullif(applied, 0) as ship_rate,
  shipped / nullif(orders, 0) as order_ship_rate, shipped / nullif(auto_pass, 0) as review_conversion
from counts
