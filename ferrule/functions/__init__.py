"""Column-level building blocks shared by the operators."""

from ferrule.functions.hashing import uniform
from ferrule.functions.ranking import row_rank, running_sums
from ferrule.functions.quantiles import exact_medians, nearest_rank_quantiles

__all__ = ["uniform", "row_rank", "running_sums", "exact_medians", "nearest_rank_quantiles"]
