-- Connected components of renters linked by equal id numbers, equal mobiles, or an order mobile equal to another's mobile.
with recursive norm as (
  select id, nullif(upper(regexp_replace(id_card_num, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), '') as card,
    nullif(upper(regexp_replace(mobile, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), '') as mob
  from renters
), used as (
  select distinct user_id as id, nullif(upper(regexp_replace(user_mobile, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), '') as mob
  from rental_orders where user_id in (select id from renters)
), edges as (
  select a.id as x, b.id as y from norm a join norm b on a.card = b.card
  union select a.id, b.id from norm a join norm b on a.mob = b.mob
  union select u.id, b.id from used u join norm b on u.mob = b.mob
  union select b.id, u.id from used u join norm b on u.mob = b.mob
), reach(id, c) as (
  select id, id from norm
  union
  select r.id, e.y from reach r join edges e on e.x = r.c
), labels as (
  select id, min(c) as cluster_id from reach group by id
)
select id, cluster_id, count(*) over (partition by cluster_id) as cluster_size from labels
