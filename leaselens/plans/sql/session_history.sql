-- Ordered messages, last speaker and turn count per conversation; a message with no turn sorts first.
with m as (
  select conv_id,
    list({'turn': turn, 'role': role, 'text': text} order by turn nulls first, role nulls first, text nulls first) as messages,
    count(*) as turns
  from conversations group by conv_id
)
select conv_id, messages, messages[-1].role as last_role, turns from m
