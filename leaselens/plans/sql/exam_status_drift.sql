-- Weekly PSI of exam verdict shares against the earliest Monday-Sunday week that has exams on all seven dates.
with x as (
  select cast(time as date) as d,
    coalesce(case when json_valid(data) then json_extract_string(data, '$.status') end, 'null') as bucket
  from risk_exams
), wk as (
  select *, cast(d - (isodow(d) - 1) * interval 1 day as date) as week_start from x where d is not null
), full_weeks as (
  select week_start from wk group by week_start having count(distinct d) = 7
), kept as (
  select * from wk where week_start in (select week_start from full_weeks)
), shares as (
  select week_start, bucket, count(*) * 1.0 / sum(count(*)) over (partition by week_start) as share
  from kept group by week_start, bucket
), base as (
  select bucket, share from shares where week_start = (select min(week_start) from full_weeks)
), terms as (
  select s.week_start, sum(case when s.share > 0 and b.share > 0 then (s.share - b.share) * ln(s.share / b.share) else 0 end) as psi
  from shares s join base b on b.bucket = s.bucket group by s.week_start
)
select k.week_start, count(*) as exams, coalesce(max(t.psi), 0) as psi
from kept k left join terms t on t.week_start = k.week_start group by k.week_start
