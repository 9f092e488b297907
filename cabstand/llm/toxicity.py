"""Score toxicity using weak supervision (Ratner et al., 2016).

Labeling functions (voters) based on lexicons and patterns vote on every document. A label model
estimates each voter's reliability from those votes and assigns each document a posterior label. A
linear classifier trained on these labels produces the final scores, and also generalizes to words
that no voter covers.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, getbit, lit

from cabstand.llm.batches import apply_text_udf
from cabstand.llm.classifier import MAX_EXAMPLES, TextClassifier, probability, sample
from cabstand.llm.label_model import LabelModel
from cabstand.llm.tables import working_tables
from cabstand.llm.voters import Voters, induce_terms
from cabstand.operators.joins import join_aggregate

# Vote pattern counts are collected to the driver, and there can be 2 ** n_voters patterns.
MAX_VOTERS = 20


@dataclass(frozen=True)
class ToxicityModel:
    """The voters, their fitted label model, and the classifier trained on its labels."""

    voters: Voters
    label_model: LabelModel
    classifier: TextClassifier

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        voters: Voters = Voters(),
        most_examples: int = MAX_EXAMPLES,
    ) -> "ToxicityModel":
        """Fit the model on ``docs`` and a possibly empty ``labels`` (``doc_id``, ``toxic``).

        Labels are used to induce additional terms and anchor the label model; null labels are
        ignored. Term induction and classifier training each use at most ``most_examples``
        documents, while the label model uses the votes on all documents.
        """
        if len(voters.names) > MAX_VOTERS:
            raise ValueError(f"{len(voters.names)} voters are more than {MAX_VOTERS}")
        valid_labels = labels.selectExpr("doc_id", "double(toxic) AS target").dropna()
        targets = valid_labels.groupBy("doc_id").agg(
            F.round(avg("target")).alias("target")
        )
        with working_tables(docs.sparkSession) as store:
            induced_terms = induce_terms(
                sample(docs, targets, most_examples, store), store
            )
            voters = replace(voters, terms=(*voters.terms, *induced_terms))
            bitmasks = docs.select(
                "doc_id", _vote_bitmask(docs, voters).alias("ballot")
            )
            doc_votes = store(join_aggregate(bitmasks, targets, "doc_id", "left"))
            label_model = _fit_label_model(doc_votes, len(voters.names))
            posterior = coalesce("target", _posterior(label_model)).alias("target")
            examples = sample(
                docs, doc_votes.select("doc_id", posterior), most_examples, store
            )
            return cls(
                voters, label_model, TextClassifier.fit(voters.measures, examples)
            )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and a ``score`` from 0 to 1 based only on its full text.

        Null text is treated as empty, and ids may be null or duplicated. No shuffle is required.
        Other columns are ignored, and empty input returns no rows. A model fitted on an empty
        corpus scores every document 0.5.
        """
        return docs.select(
            "doc_id", probability(self.classifier.log_odds(docs)).alias("score")
        )


def _vote_bitmask(docs: DataFrame, voters: Voters) -> Column:
    """Encode each text's votes as a bitmask with one bit per voter."""
    bits = 1 << np.arange(len(voters.names))
    return apply_text_udf(
        docs, lambda texts: pa.array(voters.votes(texts) @ bits), "long"
    )


def _fit_label_model(doc_votes: DataFrame, n_voters: int) -> LabelModel:
    patterns = doc_votes.groupBy("ballot", "target").count().toArrow()
    patterns = patterns.sort_by([("ballot", "ascending"), ("target", "ascending")])
    bitmasks, targets, counts = (column.to_numpy() for column in patterns.columns)
    return LabelModel.fit(bitmasks[:, None] >> np.arange(n_voters) & 1, counts, targets)


def _posterior(model: LabelModel) -> Column:
    """Compute the label model's posterior probability from the ``ballot`` bitmask column."""
    votes = [getbit("ballot", lit(voter)) for voter in range(len(model.parents))]
    terms = (
        lit(evidence.ravel().tolist())[2 * votes[parent] + vote]
        for evidence, parent, vote in zip(model.evidence, model.parents, votes)
    )
    return probability(sum(terms, lit(model.prior_log_odds)))
