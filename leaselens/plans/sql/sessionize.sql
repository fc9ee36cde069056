-- Sessions per user: a gap of more than one hour starts a new session.
with e as (
  select user_id, ts, event_type,
    case when lag(ts) over (partition by user_id order by ts) is null
      or ts - lag(ts) over (partition by user_id order by ts) > interval 3600 seconds then 1 else 0 end as new_session
  from events where user_id is not null and ts is not null
), s as (
  select *, sum(new_session) over (partition by user_id order by ts rows between unbounded preceding and current row) as sid from e
)
select user_id, min(ts) as session_start, max(ts) as session_end, count(*) as events,
  coalesce(list_sort(list(distinct event_type) filter (where event_type is not null)), []::varchar[]) as event_types
from s group by user_id, sid
