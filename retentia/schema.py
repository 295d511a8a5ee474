"""Column names, types, value domains and the business constants of the rules."""

from __future__ import annotations

from pyspark.sql import types as T

# The 25 customer feature columns, in the order of an export file.
FEATURE_COLUMNS = [
    "age", "gender", "region", "acquisition_channel", "subscription_type",
    "contract_type", "tenure_months", "monthly_revenue", "total_revenue",
    "number_of_products_used", "number_of_logins_last_30_days",
    "average_session_duration", "feature_usage_score",
    "support_tickets_last_90_days", "unresolved_tickets", "late_payments",
    "discount_used", "payment_method", "satisfaction_score", "nps_score",
    "last_interaction_days_ago", "marketing_email_open_rate",
    "campaign_click_rate", "customer_success_calls", "renewal_due_in_days",
]

# customer_id plus the 25 features: what an upload must name in its header.
REQUIRED_COLUMNS = ["customer_id"] + FEATURE_COLUMNS

INT_COLUMNS = {
    "age", "tenure_months", "number_of_products_used",
    "number_of_logins_last_30_days", "support_tickets_last_90_days",
    "unresolved_tickets", "late_payments", "nps_score",
    "last_interaction_days_ago", "customer_success_calls",
    "renewal_due_in_days", "churn",
}
DOUBLE_COLUMNS = {
    "monthly_revenue", "total_revenue", "average_session_duration",
    "feature_usage_score", "satisfaction_score", "marketing_email_open_rate",
    "campaign_click_rate",
}
BOOLEAN_COLUMNS = {"discount_used"}


def spark_type(column: str) -> T.DataType:
    if column in INT_COLUMNS:
        return T.IntegerType()
    if column in DOUBLE_COLUMNS:
        return T.DoubleType()
    if column in BOOLEAN_COLUMNS:
        return T.BooleanType()
    return T.StringType()


# Typed customer row as parsed from an upload: id, 25 features and the label.
CUSTOMER_ROW_COLUMNS = REQUIRED_COLUMNS + ["churn"]
CUSTOMER_ROW_SCHEMA = T.StructType(
    [T.StructField(c, spark_type(c), True) for c in CUSTOMER_ROW_COLUMNS])

# Category of each required column on the upload-schema page.
COLUMN_CATEGORIES = {
    "customer_id": "identity", "age": "identity", "gender": "identity",
    "region": "identity",
    "acquisition_channel": "account", "subscription_type": "account",
    "contract_type": "account", "tenure_months": "account",
    "monthly_revenue": "account", "total_revenue": "account",
    "payment_method": "account", "discount_used": "account",
    "late_payments": "account", "renewal_due_in_days": "account",
    "number_of_products_used": "usage", "number_of_logins_last_30_days": "usage",
    "average_session_duration": "usage", "feature_usage_score": "usage",
    "last_interaction_days_ago": "usage", "marketing_email_open_rate": "usage",
    "campaign_click_rate": "usage",
}


def column_category(column: str) -> str:
    return COLUMN_CATEGORIES.get(column, "support")


# Valid domains of the feature columns (inclusive ranges, allowed labels).
NUMERIC_DOMAINS = {
    "age": (18, 78),
    "tenure_months": (1, 96),
    "number_of_products_used": (1, 8),
    "number_of_logins_last_30_days": (0, 80),
    "average_session_duration": (1, 95),
    "feature_usage_score": (0, 100),
    "support_tickets_last_90_days": (0, 15),
    "late_payments": (0, 6),
    "satisfaction_score": (1, 10),
    "nps_score": (-100, 100),
    "last_interaction_days_ago": (0, 180),
    "marketing_email_open_rate": (0, 1),
    "campaign_click_rate": (0, 1),
    "customer_success_calls": (0, 12),
    "renewal_due_in_days": (1, 365),
}
NON_NEGATIVE_COLUMNS = ("monthly_revenue", "total_revenue")
TEXT_DOMAINS = {
    "gender": ["Female", "Male", "Non-binary", "Prefer not to say"],
    "region": ["North America", "Europe", "Asia Pacific", "Latin America",
               "Middle East & Africa"],
    "acquisition_channel": ["Organic Search", "Paid Search", "Partner",
                            "Referral", "Outbound Sales", "Social"],
    "subscription_type": ["Basic", "Professional", "Business", "Enterprise"],
    "contract_type": ["Monthly", "Annual", "Two-Year"],
    "payment_method": ["Credit Card", "ACH", "Invoice", "PayPal"],
}

# Model inputs: 25 numeric (booleans as 0/1) then 8 categorical.
NUMERIC_MODEL_INPUTS = [
    "age", "tenure_months", "monthly_revenue", "total_revenue",
    "number_of_products_used", "number_of_logins_last_30_days",
    "average_session_duration", "feature_usage_score",
    "support_tickets_last_90_days", "unresolved_tickets", "late_payments",
    "discount_used", "satisfaction_score", "nps_score",
    "last_interaction_days_ago", "marketing_email_open_rate",
    "campaign_click_rate", "customer_success_calls", "renewal_due_in_days",
    "engagement_score", "support_pressure_score", "payment_risk_score",
    "revenue_per_product", "renewal_risk_flag", "high_value_customer_flag",
]
CATEGORICAL_MODEL_INPUTS = [
    "gender", "region", "acquisition_channel", "subscription_type",
    "contract_type", "payment_method", "customer_age_group", "tenure_group",
]
MODEL_INPUTS = NUMERIC_MODEL_INPUTS + CATEGORICAL_MODEL_INPUTS

# What derived features, the fixed score, value and all rules read.
SCORING_INPUTS = [
    "age", "contract_type", "tenure_months", "monthly_revenue", "number_of_products_used",
    "number_of_logins_last_30_days", "average_session_duration", "feature_usage_score",
    "support_tickets_last_90_days", "unresolved_tickets", "late_payments", "discount_used", "satisfaction_score",
    "marketing_email_open_rate", "campaign_click_rate", "renewal_due_in_days",
]

# Derived and scored columns, in the order of the scored table.
DERIVED_COLUMNS = [
    "engagement_score", "support_pressure_score", "payment_risk_score",
    "revenue_per_product", "customer_age_group", "tenure_group",
    "renewal_risk_flag", "high_value_customer_flag",
]
SCORED_COLUMNS = DERIVED_COLUMNS + [
    "churn_probability", "estimated_clv", "revenue_at_risk",
    "potential_revenue_saved", "cluster_id", "segment", "segment_strategy",
    "top_churn_reasons", "recommended_action", "recommendation_explanation",
    "priority_level", "estimated_action_cost", "expected_success_probability",
    "expected_revenue_impact", "expected_revenue_saved",
]

# Features watched for drift against the training baseline.
MONITORED_FEATURES = [
    "monthly_revenue", "engagement_score", "support_pressure_score",
    "satisfaction_score", "churn_probability",
]

# Cutoffs on the churn probability, each with its own use.
DEFAULT_LABEL_THRESHOLD = 0.25   # label for uploads without churn; main model cutoff
BASELINE_THRESHOLD = 0.45        # logistic baseline cutoff
PREDICTION_THRESHOLD = 0.5       # yes/no prediction in the serving view
HIGH_RISK_THRESHOLD = 0.55       # "high risk" in KPIs, batches and monitoring
EVALUATION_THRESHOLDS = [0.25, 0.45, 0.5, 0.55]

# Snapshot table columns (all of them, as delivered).
SNAPSHOT_KEY_COLUMNS = ["snapshot_id", "customer_id", "snapshot_date", "ingested_at"]
SNAPSHOT_COLUMNS = SNAPSHOT_KEY_COLUMNS + FEATURE_COLUMNS + ["churn", "notes"]
