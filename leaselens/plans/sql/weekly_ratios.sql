-- Long form of weekly funnel sums and their ratios over complete Sunday-ending weeks.
with daily as (select order_date, sum(orders) as orders, sum(applied) as applied, sum(pre_blocked) as pre_blocked, sum(pre_cancelled) as pre_cancelled, sum(auto_reject) as auto_reject, sum(auto_pass) as auto_pass, sum(manual_reject) as manual_reject, sum(risk_pass) as risk_pass, sum(preship_reject) as preship_reject, sum(cancelled) as cancelled, sum(unreachable) as unreachable, sum(pending) as pending, sum(shipped) as shipped, sum(r_ship) as r_ship from {{funnel}} group by order_date),
wk as (
  select cast(order_date + ((7 - isodow(order_date)) % 7) * interval 1 day as date) as week_end, sum(orders) as orders, sum(applied) as applied, sum(pre_blocked) as pre_blocked, sum(pre_cancelled) as pre_cancelled, sum(auto_reject) as auto_reject, sum(auto_pass) as auto_pass, sum(manual_reject) as manual_reject, sum(risk_pass) as risk_pass, sum(preship_reject) as preship_reject, sum(cancelled) as cancelled, sum(unreachable) as unreachable, sum(pending) as pending, sum(shipped) as shipped, sum(r_ship) as r_ship
  from daily group by 1 having count(distinct order_date) = 7
)
select week_end, 'pre_blocked' as measure, cast(pre_blocked as bigint) as value, pre_blocked / nullif(orders, 0) as ratio from wk
union all
select week_end, 'pre_cancelled' as measure, cast(pre_cancelled as bigint) as value, pre_cancelled / nullif(orders, 0) as ratio from wk
union all
select week_end, 'applied' as measure, cast(applied as bigint) as value, applied / nullif(orders, 0) as ratio from wk
union all
select week_end, 'auto_reject' as measure, cast(auto_reject as bigint) as value, auto_reject / nullif(applied, 0) as ratio from wk
union all
select week_end, 'manual_reject' as measure, cast(manual_reject as bigint) as value, manual_reject / nullif(applied, 0) as ratio from wk
union all
select week_end, 'preship_reject' as measure, cast(preship_reject as bigint) as value, preship_reject / nullif(applied, 0) as ratio from wk
union all
select week_end, 'cancelled' as measure, cast(cancelled as bigint) as value, cancelled / nullif(applied, 0) as ratio from wk
union all
select week_end, 'unreachable' as measure, cast(unreachable as bigint) as value, unreachable / nullif(applied, 0) as ratio from wk
union all
select week_end, 'pending' as measure, cast(pending as bigint) as value, pending / nullif(applied, 0) as ratio from wk
union all
select week_end, 'shipped' as measure, cast(shipped as bigint) as value, shipped / nullif(applied, 0) as ratio from wk
union all
select week_end, 'shipped_over_orders' as measure, cast(shipped as bigint) as value, shipped / nullif(orders, 0) as ratio from wk
union all
select week_end, 'review_conversion' as measure, cast(shipped as bigint) as value, shipped / nullif(auto_pass, 0) as ratio from wk
