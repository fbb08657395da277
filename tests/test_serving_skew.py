"""Test scoring with and without transaction history in a single pass."""

from paysieve.evaluation.serving import with_history_and_serving_scores
from paysieve.models.scoring import RiskScorer
from paysieve.operators.features import with_time_features
from tests.support import make_history, random_transactions


def test_history_and_serving_scores_share_one_python_eval_node(
    spark, challenger, capsys
):
    transactions_df = make_history(spark, random_transactions(200, dirt=0.02))
    scorer = RiskScorer(spark, challenger)
    features_df = with_time_features(transactions_df)
    scored_df = with_history_and_serving_scores(features_df, scorer)
    scored_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1

    def collect_scores(df, *columns: str) -> list:
        return sorted(
            df.select(
                "tx_id", *(columns or ("fraud_risk_score", "fraud_label"))
            ).collect()
        )

    assert collect_scores(scored_df) == collect_scores(
        scorer.score_alone(transactions_df)
    )
    assert collect_scores(
        scored_df, "history_score", "history_label"
    ) == collect_scores(scorer.score_features(features_df))
