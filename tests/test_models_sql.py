from donorcast.plans import models
from helpers import compare_sql


def test_response_design_matches_sql(spark, odd_dir):
    compare_sql(models.response_design_matrix(spark, odd_dir), odd_dir, models.RESPONSE_DESIGN_MATRIX_SQL,
                ["contact_id"], rel=1e-12, abs_tol=1e-12)


def test_amount_design_matches_sql(spark, odd_dir):
    compare_sql(models.amount_design_matrix(spark, odd_dir), odd_dir, models.AMOUNT_DESIGN_MATRIX_SQL,
                ["contact_id"], rel=1e-12, abs_tol=1e-12)


def test_lambda_grid_matches_sql(spark, small_dir):
    compare_sql(models.lambda_grid(spark, small_dir), small_dir, models.LAMBDA_GRID_SQL, ["model", "step"],
                rel=1e-9, abs_tol=1e-15)


def test_minority_neighbours_match_brute_force(spark, small_dir):
    compare_sql(models.minority_neighbours(spark, small_dir), small_dir, models.MINORITY_NEIGHBOURS_SQL,
                ["contact_id", "rank"], rel=1e-9, abs_tol=1e-9)
