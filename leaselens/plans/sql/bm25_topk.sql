-- Okapi BM25 (k1 = 1.5, b = 0.75) by brute force over all documents; top 20 per benchmark query.
with doc_tokens as (
  select doc_id, regexp_extract_all(coalesce(text, ''), '\p{Han}|(?:[^\P{L}\p{Han}]|\p{Nd})+') as toks from documents
), postings as (
  select doc_id, len(toks) as doc_len, t.term, count(*) as tf
  from doc_tokens, unnest(toks) as t(term) group by doc_id, len(toks), t.term
), n_docs as (select count(*) as n from documents),
mean_len as (select sum(len(toks)) * 1.0 / (select n from n_docs) as l from doc_tokens),
df as (select term, count(*) as n from postings group by term),
raw_idf as (select term, ln(((select n from n_docs) - n + 0.5) / (n + 0.5)) as idf from df),
mean_idf as (select avg(idf) as m from raw_idf),
idf as (select term, case when idf < 0 then 0.25 * (select m from mean_idf) else idf end as idf from raw_idf),
q as (
  select item_id as query_id, t.term, count(*) as qtf
  from benchmark, unnest(regexp_extract_all(coalesce(text, ''), '\p{Han}|(?:[^\P{L}\p{Han}]|\p{Nd})+')) as t(term)
  group by item_id, t.term
), scored as (
  select q.query_id, p.doc_id,
    sum(q.qtf * i.idf * p.tf * 2.5 / (p.tf + 1.5 * (0.25 + 0.75 * p.doc_len / (select l from mean_len)))) as score
  from q join idf i using (term) join postings p using (term)
  group by q.query_id, p.doc_id
), ranked as (
  select *, row_number() over (partition by query_id order by round(score, 9) desc, doc_id) as rank from scored
)
select query_id, cast(rank as integer) as rank, doc_id, score from ranked where rank <= 20
