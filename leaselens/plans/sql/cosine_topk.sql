-- Exact nearest neighbours by brute force: every ordered pair of distinct vectors of equal length and non-zero norm.
with v as (
    select vec_id, embedding::double[] as e, sqrt(list_dot_product(embedding::double[], embedding::double[])) as n
    from embeddings
    where embedding is not null
),
pairs as (
    select a.vec_id as query_id, b.vec_id, list_dot_product(a.e, b.e) / (a.n * b.n) as cosine
    from v a join v b on a.vec_id <> b.vec_id and len(a.e) = len(b.e)
    where a.n > 0 and b.n > 0
),
ranked as (
    select query_id, vec_id, cosine,
           row_number() over (partition by query_id order by round(cosine, 9) desc, vec_id) as rank
    from pairs
)
select query_id, cast(rank as integer) as rank, vec_id, cosine from ranked where rank <= 20
