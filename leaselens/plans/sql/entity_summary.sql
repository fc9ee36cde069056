-- One 'Kind: a, b' line per non-empty entity kind of each document.
with e as (select * from {{extract_entities}})
select doc_id,
  cast((len(emails) > 0)::int + (len(phones) > 0)::int + (len(dates) > 0)::int as integer) as kinds,
  case when len(emails) + len(phones) + len(dates) > 0 then concat_ws(chr(10),
    case when len(emails) > 0 then 'Emails: ' || array_to_string(emails, ', ') end,
    case when len(phones) > 0 then 'Phones: ' || array_to_string(phones, ', ') end,
    case when len(dates) > 0 then 'Dates: ' || array_to_string(dates, ', ') end) end as summary
from e
