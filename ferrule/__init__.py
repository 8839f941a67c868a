"""ferrule: machine-learning data work on Spark.

Loading and cleaning tables, repeatable splits, feature steps, linear models,
exact decision trees and boosting, model selection, batch and stream scoring,
and value learning from logged episodes, all expressed as DataFrame plans.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
