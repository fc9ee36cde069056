-- E-mails, eleven-digit phone numbers and dddd-dd-dd dates: whole digit runs of the right shape, in text order.
select doc_id,
  coalesce(regexp_extract_all(text, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}'), []) as emails,
  coalesce(list_filter(regexp_extract_all(text, '[0-9]+'), lambda s: length(s) = 11), []) as phones,
  coalesce(list_filter(regexp_extract_all(text, '[0-9]*[0-9]{4}-[0-9]{2}-[0-9]{2}[0-9]*'), lambda s: length(s) = 10), []) as dates
from documents
