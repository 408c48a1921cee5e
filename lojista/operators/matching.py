"""Fuzzy name joins without a cross product.

Containment is blocked on character k-grams: if ``b`` occurs inside ``a``
then every k-gram of ``b`` occurs in ``a``. Each contained name is joined on
its *rarest* k-gram only (gram frequencies counted on the containing side),
which bounds the candidate pairs by the rarest gram's frequency, and every
candidate is then tested exactly. Names shorter than ``k`` join the
containing side's substrings of their own length. Token scores are blocked
on the first three characters of each token, since two tokens of three or
more characters can only be equal or prefix one another when those agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _grams(df: DataFrame, id_col: str, key_col: str, k: int) -> DataFrame:
    """Distinct ``(id, gram)`` for every k-gram of the key."""
    n = F.length(key_col)
    return (df.filter(n >= k)
            .select(id_col, key_col, F.explode(F.sequence(F.lit(1), n - k + 1)).alias("_pos"))
            .select(id_col, F.substring(F.col(key_col), F.col("_pos"), k).alias("gram"))
            .distinct())


def containment_pairs(outer: DataFrame, inner: DataFrame, outer_id: str, outer_key: str,
                      inner_id: str, inner_key: str, k: int = 5, min_inner: int = 1) -> DataFrame:
    """All ``(outer_id, inner_id)`` whose outer key contains the inner key
    (inner keys of at least ``min_inner`` characters; NULL keys never match).

    ``outer`` and ``inner`` should be distinct on their id columns.
    """
    o = outer.select(F.col(outer_id).alias("_oid"), F.col(outer_key).alias("_okey")).filter(F.col("_okey").isNotNull())
    i = (inner.select(F.col(inner_id).alias("_iid"), F.col(inner_key).alias("_ikey"))
         .filter(F.col("_ikey").isNotNull() & (F.length("_ikey") >= max(min_inner, 1))))

    # Long inner keys: block on the rarest k-gram.
    o_grams = _grams(o, "_oid", "_okey", k)
    freq = o_grams.groupBy("gram").agg(F.count(F.lit(1)).alias("_f"))
    i_grams = _grams(i, "_iid", "_ikey", k).join(freq, "gram", "left")
    # A gram absent from every outer key comes first and rules the inner key out entirely.
    rarest = (i_grams.groupBy("_iid").agg(F.min(F.struct(F.coalesce("_f", F.lit(0)).alias("_f"), "gram")).alias("_r"))
              .filter(F.col("_r._f") > 0).select("_iid", "_r.gram"))
    long_pairs = rarest.join(o_grams, "gram").select("_oid", "_iid")

    # Short inner keys: join on outer substrings of the same length.
    short = i.filter(F.length("_ikey") < k)
    lengths = list(range(max(min_inner, 1), k))
    subs = None
    for m in lengths:
        part = _grams(o, "_oid", "_okey", m).withColumnRenamed("gram", "_sub")
        subs = part if subs is None else subs.unionByName(part)
    pairs = long_pairs
    if subs is not None:
        short_pairs = short.join(subs, short._ikey == subs._sub).select("_oid", "_iid")
        pairs = pairs.unionByName(short_pairs)
    checked = (pairs.distinct().join(o, "_oid").join(i, "_iid")
               .filter(F.contains(F.col("_okey"), F.col("_ikey"))))
    return checked.select(F.col("_oid").alias(outer_id), F.col("_iid").alias(inner_id))


def overlapping_names(left: DataFrame, left_key: str, right: DataFrame, right_key: str, min_length: int, min_ratio: float) -> DataFrame:
    """All ``(left_key, right_key)`` of which one contains the other.

    The shorter key has at least ``min_length`` characters and ``min_ratio`` of the longer one's. Both sides are distinct.
    """
    pairs = (containment_pairs(left, right, left_key, left_key, right_key, right_key, min_inner=min_length)
             .unionByName(containment_pairs(right, left, right_key, right_key, left_key, left_key, min_inner=min_length)).distinct())
    short, long = F.least(F.length(left_key), F.length(right_key)), F.greatest(F.length(left_key), F.length(right_key))
    return pairs.filter(short >= min_ratio * long)


def _tokens(df: DataFrame, id_col: str, key_col: str, min_len: int) -> DataFrame:
    """``(id, token, count)``: tokens split on spaces, repeats counted within
    the row, so no shuffle is needed. ``df`` should be distinct on ``id``."""
    toks = F.filter(F.split(F.col(key_col), " "), lambda t: F.length(t) >= min_len)
    return (df.select(id_col, toks.alias("_all"))
            .select(id_col, "_all", F.explode(F.array_distinct("_all")).alias("token"))
            .select(id_col, "token", F.size(F.filter("_all", lambda x: x == F.col("token"))).alias("_c")))


def token_scores(left: DataFrame, right: DataFrame, left_id: str, left_key: str,
                 right_id: str, right_key: str, min_len: int = 3) -> DataFrame:
    """``(left_id, right_id, score)`` summed over token pairs of at least
    ``min_len`` characters: 2 when equal, 1 when one prefixes the other.
    Repeated tokens count again. Only pairs with a positive score appear.

    This lists every scored pair, so names sharing a frequent word all pair
    up; to pick the best match per left key use :func:`best_token_match`."""
    lt = _tokens(left, left_id, left_key, min_len).withColumnRenamed("token", "_lt").withColumnRenamed("_c", "_lc")
    rt = _tokens(right, right_id, right_key, min_len).withColumnRenamed("token", "_rt").withColumnRenamed("_c", "_rc")
    lt = lt.withColumn("_b", F.substring("_lt", 1, min_len))
    rt = rt.withColumn("_b", F.substring("_rt", 1, min_len))
    pair = (F.when(F.col("_lt") == F.col("_rt"), 2)
            .when(F.col("_lt").startswith(F.col("_rt")) | F.col("_rt").startswith(F.col("_lt")), 1)
            .otherwise(0))
    scored = (lt.join(rt, "_b").withColumn("_s", pair * F.col("_lc") * F.col("_rc"))
              .filter(F.col("_s") > 0))
    return scored.groupBy(left_id, right_id).agg(F.sum("_s").cast("int").alias("score"))


def _related_tokens(left_vocab: DataFrame, right_vocab: DataFrame, min_len: int) -> DataFrame:
    """``(_lt, _rt, _w)`` for every left and right token that are equal
    (weight 2) or of which one prefixes the other (weight 1). Both sides
    are vocabularies (distinct tokens of ``min_len``+ characters); each
    prefix relation is an equi-join of a token's prefixes with the other
    vocabulary, so only related pairs are ever formed."""
    def prefixes(df: DataFrame, col: str, strict: bool) -> DataFrame:
        top = F.length(col) - (1 if strict else 0)
        return (df.filter(top >= min_len)
                .select(col, F.explode(F.sequence(F.lit(min_len), top)).alias("_n"))
                .select(col, F.substring(F.col(col), F.lit(1), F.col("_n")).alias("_p")))
    # Left token equal to, or a prefix of, a right token.
    left_in_right = (prefixes(right_vocab, "_rt", strict=False)
                     .join(left_vocab, F.col("_p") == F.col("_lt")).select("_lt", "_rt"))
    # Right token a strict prefix of a left token.
    right_in_left = (prefixes(left_vocab, "_lt", strict=True)
                     .join(right_vocab, F.col("_p") == F.col("_rt")).select("_lt", "_rt"))
    return (left_in_right.unionByName(right_in_left)
            .withColumn("_w", F.when(F.col("_lt") == F.col("_rt"), 2).otherwise(1)))


def pair_token_scores(pairs: DataFrame, left: DataFrame, right: DataFrame, left_id: str, left_key: str,
                      right_id: str, right_key: str, min_len: int = 3) -> DataFrame:
    """The token score (as in :func:`token_scores`) of each given
    ``(left_id, right_id)`` pair, 0 when none of their tokens relate. The
    work is bounded by the pairs times their token counts."""
    lt = _tokens(left, left_id, left_key, min_len).withColumnRenamed("token", "_lt").withColumnRenamed("_c", "_lc")
    rt = _tokens(right, right_id, right_key, min_len).withColumnRenamed("token", "_rt").withColumnRenamed("_c", "_rc")
    p = pairs.select(left_id, right_id).distinct()
    pair = (F.when(F.col("_lt") == F.col("_rt"), 2)
            .when(F.col("_lt").startswith(F.col("_rt")) | F.col("_rt").startswith(F.col("_lt")), 1)
            .otherwise(0))
    scored = (p.join(lt, left_id).join(rt, right_id)
              .groupBy(left_id, right_id).agg(F.sum(pair * F.col("_lc") * F.col("_rc")).cast("int").alias("score")))
    return p.join(scored, [left_id, right_id], "left").withColumn("score", F.coalesce("score", F.lit(0)))


def best_token_match(left: DataFrame, right: DataFrame, left_id: str, left_key: str, right_id: str,
                     right_key: str, right_order: str, min_len: int = 3, min_score: int = 1,
                     hot_postings: int | None = None) -> DataFrame:
    """For each left id, the right id with the highest token score (as in
    :func:`token_scores`), ties going to the smallest ``right_order``; only
    scores of at least ``min_score`` count. Both sides should be distinct on
    their ids.

    Exact without forming the pairs that only share frequent tokens. A
    right token held by more than ``hot_postings`` right keys is *hot*:
    * pairs related through any non-hot token are enumerated (each such
      token reaches at most ``hot_postings`` right keys) and scored exactly;
    * every other right key scores against a left key through its hot
      tokens alone, so right keys with the same hot tokens (and counts)
      score alike: each distinct hot-token set is scored once, represented
      by its key with the smallest ``right_order``. A representative with
      more related tokens also appears above with its full, higher score,
      so the best pair always carries its true score.
    ``hot_postings`` moves work between the two paths, never results: a
    low value sends frequent words to the per-set path, whose size is the
    left keys times the distinct hot-token sets they relate to, instead of
    times every right key holding those words. By default it is the square
    root of the number of right keys (at least 50), so the pair path reaches
    at most that many keys per token and few words count as hot.
    """
    lt = _tokens(left, left_id, left_key, min_len).withColumnRenamed("token", "_lt").withColumnRenamed("_c", "_lc")
    rt = _tokens(right, right_id, right_key, min_len).withColumnRenamed("token", "_rt").withColumnRenamed("_c", "_rc")
    if hot_postings is None:
        limit = right.agg(F.greatest(F.lit(50.0), F.sqrt(F.count(F.lit(1))))).scalar()
    else:
        limit = F.lit(hot_postings)
    postings = rt.groupBy("_rt").agg(F.count(F.lit(1)).alias("_df")).withColumn("_hot", F.col("_df") > limit)
    related = _related_tokens(lt.select("_lt").distinct(), postings.select("_rt"), min_len).join(postings, "_rt")
    cold = related.filter(~F.col("_hot")).select("_lt", "_rt")
    hot = related.filter(F.col("_hot")).select("_lt", "_rt", "_w")

    # Pairs related through a non-hot token, with their full scores.
    cold_pairs = (lt.select(left_id, "_lt").join(cold, "_lt").join(rt.select(right_id, "_rt"), "_rt")
                  .select(left_id, right_id).distinct())
    scored = pair_token_scores(cold_pairs, left, right, left_id, left_key, right_id, right_key, min_len)
    scored = scored.join(right.select(right_id, right_order), right_id)

    # Hot-token sets of the right keys, each with its first key by order.
    hot_vocab = postings.filter(F.col("_hot")).select("_rt")
    sets = (rt.join(hot_vocab, "_rt").groupBy(right_id)
            .agg(F.array_sort(F.collect_list(F.struct("_rt", "_rc"))).alias("_set"))
            .join(right.select(right_id, right_order), right_id)
            .groupBy("_set").agg(F.min_by(F.struct(right_order, right_id), F.struct(right_order, right_id))
                                 .alias("_first")))
    set_tokens = sets.select("_set", "_first", F.explode("_set").alias("_e")).select(
        "_set", "_first", F.col("_e._rt").alias("_rt"), F.col("_e._rc").alias("_rc"))
    by_set = (lt.join(hot, "_lt").join(set_tokens, "_rt")
              .groupBy(left_id, "_set", "_first")
              .agg(F.sum(F.col("_w") * F.col("_lc") * F.col("_rc")).cast("int").alias("score"))
              .select(left_id, F.col("_first").getField(right_id).alias(right_id),
                      F.col("_first").getField(right_order).alias(right_order), "score"))

    cands = scored.unionByName(by_set).filter(F.col("score") >= min_score)
    w = Window.partitionBy(left_id).orderBy(F.col("score").desc(), F.col(right_order).asc(), F.col(right_id).asc())
    return (cands.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
            .select(left_id, right_id, "score"))
