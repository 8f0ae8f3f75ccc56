"""DuckDB reference queries for the parts of :mod:`tagtide.plans.learning` that need no fitted model."""

from tagtide.plans import common_sql as sql

_VALID_LABELLED_SENTENCES = f"(select * from labelled_sentences where label between 0 and 4 and {sql.trim_whitespace('sentence')} != '')"

LEXICON_CONFUSION = f"""
select label::int as label, predicted::int as predicted, count(label_id) as n,
    n / nullif(sum(n) over (partition by label), 0) as label_share,
    n / nullif(sum(n) over (partition by predicted), 0) as predicted_share
from (select * from range(5) as actual(label), range(5) as guessed(predicted))
left join (select *, {sql.score("sentence")} as predicted from {_VALID_LABELLED_SENTENCES}) using (label, predicted)
group by label, predicted
"""

LEARN_LEXICON = f"""
select word, count(*) as n_sentences, avg(label) as mean_label, round(avg(label) - 2)::int as learned_weight,
    any_value(weight) as current_weight
from (select label, unnest(list_distinct({sql.words("sentence")})) as word from {_VALID_LABELLED_SENTENCES})
left join lexicon using (word)
group by word having count(*) >= 10
"""
