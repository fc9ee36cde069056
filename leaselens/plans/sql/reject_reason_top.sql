-- The ten most frequent trimmed reject rules among applied kept orders per channel.
with risk1 as (
  select * exclude (rn) from (
    select *, row_number() over (partition by order_id order by update_time desc, decision_result desc nulls last, risk desc nulls last) as rn
    from order_risk) where rn = 1
), reasons as (
  select distinct k.order_id, c.channel, regexp_replace(x.reason, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') as reason
  from {{order_dedup}} k
  join {{channel_attribution}} c on c.order_id = k.order_id
  join risk1 r on r.order_id = k.order_id,
  unnest(case when json_valid(r.decision_result) then from_json(json_extract(r.decision_result, '$.rejected'), '["VARCHAR"]') end) as x(reason)
  where k.status not in (1, 13) and x.reason is not null
), ranked as (
  select channel, reason, count(*) as orders,
    row_number() over (partition by channel order by count(*) desc, reason) as rank
  from reasons group by channel, reason
)
select channel, cast(rank as integer) as rank, reason, orders from ranked where rank <= 10
