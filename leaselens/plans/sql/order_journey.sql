-- Waits between neighbouring events of each order, by week of the order.
with latest as (
  select * exclude (rn) from (select *, row_number() over (partition by id order by update_time desc) as rn from rental_orders) where rn = 1
), kept as (
  select o.id as order_id, cast(date_trunc('week', o.create_time) as date) as week_start, o.create_time, o.go_express_date from {{order_dedup}} k join latest o on o.id = k.order_id
), events as (
  select order_id, 1 as place, 'placed' as event, create_time as t from kept
  union all select k.order_id, 2, 'auto_verdict', v.time from {{risk_json_fields}} k join auto_verdicts v on v.trace_id = k.trace_id
  union all select order_id, 3, 'payment', pay_time from order_payments union all select order_id, 4, 'transfer', transfer_time from transfers
  union all select order_id, 5, 'note', create_time from order_notes union all select order_id, 6, 'decision', update_time from order_risk
  union all select order_id, 7, 'platform_verdict', time from platform_verdicts union all select order_id, 8, 'shipped', go_express_date from kept
), moves as (
  select week_start, order_id, event as from_event, lead(event) over w as to_event, lead(t) over w - t as wait
  from events join kept using (order_id) where t is not null window w as (partition by order_id order by t, place)
)
select week_start, from_event, to_event, count(*) as transitions, count(distinct order_id) as orders,
  cast(floor(epoch(quantile_disc(wait, 0.5))) as bigint) as median_seconds, cast(floor(epoch(quantile_disc(wait, 0.9))) as bigint) as p90_seconds
from moves where to_event is not null group by week_start, from_event, to_event
