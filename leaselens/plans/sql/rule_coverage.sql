-- Reject rules ranked by the late contracts that each adds to those flagged by the rules before it, as of 2025-09-14.
with recursive risk1 as (
  select * exclude (rn) from (
    select *, row_number() over (partition by order_id order by update_time desc, decision_result desc nulls last, risk desc nulls last) as rn
    from order_risk) where rn = 1
), named as (
  select distinct r.order_id, regexp_replace(x.reason, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') as rule
  from risk1 r, unnest(case when json_valid(r.decision_result) then from_json(json_extract(r.decision_result, '$.rejected'), '["VARCHAR"]') end) as x(reason)
), outcomes as (
  select order_id, coalesce(bool_or(days_late > 30), false) as late from {{overdue_days}} group by order_id
), contracts as materialized (
  select k.order_id, o.late from {{order_dedup}} k join outcomes o using (order_id)
), flags as materialized (
  select c.order_id, c.late, n.rule from contracts c join named n using (order_id) where n.rule <> ''
), ranked as (
  select 0 as rank, {'rule': '', 'new_late': 0::bigint, 'new_punctual': 0::bigint} as pick, []::varchar[] as picked
  union all
  select r.rank + 1, p.pick, list_append(r.picked, p.pick.rule)
  from ranked r, lateral (
    select {'rule': rule, 'new_late': count(*) filter (where late), 'new_punctual': count(*) filter (where not late)} as pick
    from flags where not exists (select 1 from flags g where g.order_id = flags.order_id and list_contains(r.picked, g.rule))
    group by rule order by count(*) filter (where late) desc, count(*) filter (where not late), rule limit 1) p
  where p.pick.new_late > 0
)
select cast(rank as integer) as rank, pick.rule as rule, (select count(*) from flags f where f.rule = ranked.pick.rule) as contracts,
  pick.new_late as new_late, pick.new_punctual as new_punctual,
  sum(pick.new_late) over (order by rank) / (select count(*) from contracts where late) as late_share
from ranked where rank > 0
