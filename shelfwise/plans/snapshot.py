"""Every job and report over a Parquet snapshot of the shop tables.

Each function takes a session and the folder holding ``customs``, ``goods``,
``shop_orders``, ``order_items`` and ``action_log`` as Parquet, and returns a
DataFrame.  Jobs that store tables write below :func:`shelfwise.session.work_dir`
(the session's shared checkpoint folder unless a warehouse folder is set).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.identity import age_on
from shelfwise.functions.tiers import age_band as age_band_expr
from shelfwise.functions.tiers import login_tier as login_tier_expr
from shelfwise.functions.tiers import membership_tier as membership_tier_expr
from shelfwise.functions.tiers import points_tier as points_tier_expr
from shelfwise.operators import catalogue as cat
from shelfwise.operators import clicks as ck
from shelfwise.operators import evaluation as ev
from shelfwise.operators import factorization as fz
from shelfwise.operators import features as fe
from shelfwise.operators import interactions as ia
from shelfwise.operators import popularity as pop
from shelfwise.operators import ranking as rk
from shelfwise.operators import reach
from shelfwise.operators import segments as seg
from shelfwise.operators.baskets import also_bought as goods_bought_together
from shelfwise.operators.baskets import frequent_baskets as sets_bought_together
from shelfwise.operators.companies import company_name_matches as names_of_one_company
from shelfwise.operators.sales import sales_rollup as sales_with_subtotals
from shelfwise.operators.tuning import als_tuning as compare_als_settings
from shelfwise.operators.validation import input_validation as validation_report
from shelfwise.plans import ranking, recall
from shelfwise.plans.schedule import recall_run as run_schedule
from shelfwise.session import checkpoint_root, fresh_dir, stored, work_dir
from shelfwise.sources import warehouse as wh
from shelfwise.sources.clicklog import dated_before
from shelfwise.sources.shop import ParquetShop, shop_before
from shelfwise.streaming.quarantine import quarantine_log


# The day of the snapshot, on which ages are computed, and the first day whose orders judge earlier recommendations.
SNAPSHOT_DATE = dt.date(2020, 6, 30)
SPLIT_DATE = dt.date(2020, 6, 16)


def _shop(spark: SparkSession, shop_dir: str) -> ParquetShop:
    return ParquetShop(spark, shop_dir)


def _customers(spark: SparkSession, shop_dir: str) -> DataFrame:
    return cat.distinct_customers(_shop(spark, shop_dir).customs())


# --- customer profile expressions --------------------------------------------


def membership_tier(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Membership points bucketed into four tiers, one row per customer."""
    c = _customers(spark, shop_dir)
    return c.select("cust_id", "membership_level", membership_tier_expr("membership_level").alias("mslevel"))


def points_tier(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Loyalty points bucketed into three tiers, one row per customer."""
    c = _customers(spark, shop_dir)
    return c.select("cust_id", "biz_point", points_tier_expr("biz_point").alias("user_score"))


def login_tier(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Login counts bucketed into two tiers, one row per customer."""
    c = _customers(spark, shop_dir)
    return c.select("cust_id", "login_count", login_tier_expr("login_count").alias("logincount"))


def age_from_id(spark: SparkSession, shop_dir: str, as_of=SNAPSHOT_DATE) -> DataFrame:
    """Age in completed years on ``as_of``, read from the identity number."""
    c = _customers(spark, shop_dir)
    return c.select("cust_id", "idno", age_on("idno", as_of).alias("age"))


def age_band(spark: SparkSession, shop_dir: str, as_of=SNAPSHOT_DATE) -> DataFrame:
    """Age on ``as_of`` and its band 1..7."""
    c = _customers(spark, shop_dir).select("cust_id", age_on("idno", as_of).alias("age"))
    return c.select("cust_id", "age", age_band_expr("age").alias("age_band"))


def age_today(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Age on the UTC date at which the job starts (fixed for the whole job)."""
    today = dt.datetime.now(dt.timezone.utc).date()
    return _customers(spark, shop_dir).select("cust_id", age_on("idno", today).alias("age"))


def active_customer_filter(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Customer rows whose account is not closed (copies kept)."""
    return cat.active_customer_filter(_shop(spark, shop_dir).customs())


def project_columns(spark: SparkSession, shop_dir: str) -> DataFrame:
    """The 16 profile columns the feature job reads, every row."""
    return fe.project_columns(_shop(spark, shop_dir).customs())


def fill_numeric_nulls(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Customer rows with missing integers replaced by 0."""
    customs = _shop(spark, shop_dir).customs()
    return fe.fill_numeric_nulls(customs, columns=list(fe.CUSTOMER_INT_COLUMNS))


def cast_features_double(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Customer integer columns as doubles, key kept as is."""
    return fe.cast_features_double(_shop(spark, shop_dir).customs())


def earliest_dates(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Each active customer's dates with the earliest of each over all of them."""
    return fe.earliest_dates(cat.active_customers(_shop(spark, shop_dir).customs()))


def days_since_earliest(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Days from the earliest registration and login to each active customer's own."""
    return fe.days_since_earliest(cat.active_customers(_shop(spark, shop_dir).customs()))


def company_index(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Employer names coded 0..n-1, most frequent among active customers first."""
    return fe.company_index(cat.active_customers(_shop(spark, shop_dir).customs()))


# --- catalogue and purchases ------------------------------------------------


def on_sale_filter(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Goods flagged as on sale."""
    return cat.on_sale_filter(_shop(spark, shop_dir).goods())


def priced_order_lines(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Order lines of catalogue goods with buyer and current price."""
    s = _shop(spark, shop_dir)
    return fe.priced_order_lines(s.orders(), s.order_items(), s.goods())


def customer_order_count(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Orders per customer, including orders without lines."""
    return fe.customer_order_count(_shop(spark, shop_dir).orders())


def customer_spend(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Spend per customer on catalogue goods at current prices."""
    s = _shop(spark, shop_dir)
    return fe.customer_spend(s.orders(), s.order_items(), s.goods())


def customer_purchase_stats(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Order count and spend for every active customer, 0 for non-buyers."""
    s = _shop(spark, shop_dir)
    return fe.customer_purchase_stats(s.customs(), s.orders(), s.order_items(), s.goods())


# --- features and segments --------------------------------------------------


def raw_customer_features(spark: SparkSession, shop_dir: str, as_of=SNAPSHOT_DATE) -> DataFrame:
    """The 17 features of each active customer before rescaling."""
    s = _shop(spark, shop_dir)
    return fe.raw_customer_features(s.customs(), s.orders(), s.order_items(), s.goods(), as_of)


def customer_features(spark: SparkSession, shop_dir: str, as_of=SNAPSHOT_DATE) -> DataFrame:
    """The 17 features of each active customer rescaled to [0, 1]."""
    raw = raw_customer_features(spark, shop_dir, as_of).checkpoint(eager=True)
    return fe.customer_features(raw)


def assemble_features(spark: SparkSession, shop_dir: str) -> DataFrame:
    """The 17 raw features packed into one array per active customer."""
    return fe.assemble_features(raw_customer_features(spark, shop_dir))


def minmax_scale(spark: SparkSession, shop_dir: str) -> DataFrame:
    """The feature arrays rescaled per position to [0, 1]."""
    assembled = assemble_features(spark, shop_dir).checkpoint(eager=True)
    return fe.minmax_scale(assembled)


def kmeans_segments(spark: SparkSession, shop_dir: str, k: int = seg.SEGMENT_COUNT) -> DataFrame:
    """Active customers split into k segments by K-Means on scaled features."""
    return seg.kmeans_segments(recall.scaled_features(_shop(spark, shop_dir), as_of=SNAPSHOT_DATE), k=k)


def kmeans_elbow(spark: SparkSession, shop_dir: str, ks=range(2, seg.SEGMENT_COUNT + 1)) -> DataFrame:
    """K-Means cost for each k, to choose the number of segments."""
    return seg.kmeans_elbow(recall.scaled_features(_shop(spark, shop_dir), as_of=SNAPSHOT_DATE), ks=ks)


def segment_recall(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Segment recall stored as ``dwd_kMeans``; returns the stored rows."""
    return recall.segment_recall(_shop(spark, shop_dir), work_dir(spark, "segment_recall"), as_of=SNAPSHOT_DATE)


# --- best sellers -------------------------------------------------------------


def units_sold(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Units sold per good over all order lines."""
    return pop.units_sold(_shop(spark, shop_dir).order_items())


def sales_rank(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Every sold good with its position by units."""
    return pop.sales_rank(units_sold(spark, shop_dir))


def top_sellers(spark: SparkSession, shop_dir: str, n: int = pop.HOT_LIST_SIZE) -> DataFrame:
    """The n goods with most units sold."""
    return pop.top_sellers(units_sold(spark, shop_dir), n)


def hot_fanout(spark: SparkSession, shop_dir: str, n: int = pop.HOT_LIST_SIZE) -> DataFrame:
    """Every customer with every good of the top-seller list."""
    return recall.hot_list(_shop(spark, shop_dir), n)


def sellable_catalogue(spark: SparkSession, shop_dir: str) -> DataFrame:
    """The catalogue stored as ``dwd_good``; returns the stored rows."""
    return recall.sellable_catalogue(_shop(spark, shop_dir), work_dir(spark, "sellable_catalogue"))


def hot_recall(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Hot recall stored as ``dwd_hotsell``; returns the stored rows."""
    return recall.hot_recall(_shop(spark, shop_dir), work_dir(spark, "hot_recall"))


def parquet_sink(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Hot recall replaced twice in the same folder; returns what is read back."""
    base = work_dir(spark, "parquet_sink")
    shop = _shop(spark, shop_dir)
    recall.hot_recall(shop, base)
    return recall.hot_recall(shop, base)


def parquet_scan(spark: SparkSession, shop_dir: str) -> DataFrame:
    """The stored catalogue read back from below its base location."""
    base = work_dir(spark, "parquet_scan")
    recall.sellable_catalogue(_shop(spark, shop_dir), base)
    return wh.read_table(spark, base, wh.CATALOGUE_TABLE)


def text_sink(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Hot recall written as ``[cust_id,good_id,rank]`` text lines, read back."""
    path = f"{work_dir(spark, 'text_sink')}/{wh.HOT_TABLE}_text"
    rows = recall.hot_list(_shop(spark, shop_dir)).select("cust_id", "good_id", "rank")
    wh.write_text_rows(rows, path)
    return spark.read.text(path)


# --- click log and factorisation -----------------------------------------------


def action_weight(spark: SparkSession, shop_dir: str) -> DataFrame:
    """The weight of every action token seen in well-formed log lines."""
    return ia.action_weights(_shop(spark, shop_dir).action_log())


def interaction_score(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Weighted action sums per (customer, good)."""
    return ia.interaction_score(_shop(spark, shop_dir).action_log())


def dense_item_ids(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Catalogue goods numbered 1..n in key order."""
    return ia.dense_item_ids(_shop(spark, shop_dir).goods())


def dense_user_ids(spark: SparkSession, shop_dir: str) -> DataFrame:
    """All customers numbered 1..n in key order."""
    return ia.dense_user_ids(_shop(spark, shop_dir).customs())


def encode_ids(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Interaction scores keyed by dense customer and good numbers."""
    s = _shop(spark, shop_dir)
    return ia.encode_ids(
        ia.interaction_score(s.action_log()), ia.dense_user_ids(s.customs()), ia.dense_item_ids(s.goods())
    )


def rating_matrix(spark: SparkSession, shop_dir: str) -> DataFrame:
    """The sparse customer x good rating matrix over dense ids."""
    s = _shop(spark, shop_dir)
    return ia.rating_matrix(s.action_log(), s.customs(), s.goods())


def decode_ids(spark: SparkSession, shop_dir: str) -> DataFrame:
    """The rating matrix with business keys restored through the same dictionaries."""
    s = _shop(spark, shop_dir)
    ratings, uids, gids = recall.ratings_and_ids(s)
    return ia.decode_ids(ratings, uids, gids).select("cust_id", "good_id", F.col("score").cast("double"))


def als_fit(spark: SparkSession, shop_dir: str) -> DataFrame:
    """User and item factors of explicit ALS on the rating matrix."""
    ratings = rating_matrix(spark, shop_dir).checkpoint(eager=True)
    return fz.factor_table(fz.als_fit(ratings))


def als_top_items(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Each rated customer number's 30 best-scored good numbers."""
    ratings = rating_matrix(spark, shop_dir).checkpoint(eager=True)
    return fz.als_top_items(fz.als_fit(ratings))


def als_recall(spark: SparkSession, shop_dir: str) -> DataFrame:
    """ALS recall stored as ``dwd_ALS_Iter20``; returns the stored rows."""
    return recall.als_recall(_shop(spark, shop_dir), work_dir(spark, "als_recall"))


def train_test_split(spark: SparkSession, shop_dir: str) -> DataFrame:
    """The rating matrix with a seeded 80/20 train/test label per row."""
    return fz.train_test_split(rating_matrix(spark, shop_dir))


def als_holdout_eval(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Error of ALS trained on the 80% split, measured on the held-out 20%."""
    return fz.als_holdout_eval(rating_matrix(spark, shop_dir))


def als_tuning(spark: SparkSession, shop_dir: str, split: dt.date = SPLIT_DATE) -> DataFrame:
    """Factorisation settings, compared by how many goods clicked since ``split`` their lists of before hold."""
    s = _shop(spark, shop_dir)
    uids, gids = ia.dense_user_ids(s.customs()), ia.dense_item_ids(s.goods())
    log = s.action_log()
    logs = (log.where(dated_before(split)), log.where(~dated_before(split)))
    return compare_als_settings(*(ia.rating_matrix(part, s.customs(), s.goods(), uids, gids) for part in logs))


# --- clicks and sales ----------------------------------------------------------


def click_sessions(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Each customer's visits, which end with a pause of more than 30 minutes."""
    return ck.click_sessions(ck.distinct_clicks(_shop(spark, shop_dir).action_log()))


def purchase_attribution(spark: SparkSession, shop_dir: str) -> DataFrame:
    """For every good ordered, the buyer's last click on it before the order."""
    s = _shop(spark, shop_dir)
    return ck.purchase_attribution(ck.distinct_clicks(s.action_log()), s.orders(), s.order_items())


def purchase_funnel(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Per good, how many customers browse, fill the cart and order, and how fast."""
    s = _shop(spark, shop_dir)
    return ck.purchase_funnel(ck.distinct_clicks(s.action_log()), s.orders(), s.order_items())


def sales_rollup(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Sales by category, good and month, with all subtotals."""
    s = _shop(spark, shop_dir)
    return sales_with_subtotals(s.orders(), s.order_items(), s.goods())


# --- judging and ranking the recall lists -----------------------------------------


def also_bought(spark: SparkSession, shop_dir: str) -> DataFrame:
    """For every good sold, the 30 catalogue goods most often in the same order."""
    s = _shop(spark, shop_dir)
    return goods_bought_together(s.order_items(), s.goods())


def frequent_baskets(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Sets of three or more goods that at least one in a thousand orders contain."""
    return sets_bought_together(_shop(spark, shop_dir).order_items())


def good_reach(spark: SparkSession, shop_dir: str) -> DataFrame:
    """About how many different customers clicked each good in the last 1, 7 and 30 days of the snapshot."""
    store = fresh_dir(spark, "good_reach")
    reach.add_clicks(ck.typed_clicks(_shop(spark, shop_dir).action_log()), store)
    return reach.good_reach(spark, store, SNAPSHOT_DATE)


def recall_overlap(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Per customer, how many goods the hot, segment and ALS lists hold and share."""
    s = _shop(spark, shop_dir)
    segment = recall.segment_candidates(s, as_of=SNAPSHOT_DATE)
    return ev.recall_overlap(s.customs(), top_sellers(spark, shop_dir), segment, recall.als_candidates(s))


def als_recall_coverage(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Share of rated customers and of catalogue goods that appear in the ALS lists."""
    s = _shop(spark, shop_dir)
    ratings, uids, gids = recall.ratings_and_ids(s)
    ratings = ratings.checkpoint(eager=True)
    return ev.als_recall_coverage(ratings, s.goods(), recall.als_lists(ratings, uids, gids))


def segment_recall_stability(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Agreement of the customer segments between two seeds."""
    features = recall.scaled_features(_shop(spark, shop_dir), as_of=SNAPSHOT_DATE)
    runs = [seg.kmeans_segments(features, seed=seed) for seed in (seg.DEFAULT_SEED, seg.DEFAULT_SEED + 1)]
    return ev.segment_agreement(*runs)


def recall_backtest(spark: SparkSession, shop_dir: str, split: dt.date = SPLIT_DATE) -> DataFrame:
    """How many of the goods ordered since ``split`` each recall list would have recommended before it."""
    s = _shop(spark, shop_dir)
    past = shop_before(s, split)
    known = ranking.bought_since(s, split).join(s.customs().select("cust_id"), "cust_id", "left_semi")
    hot = pop.top_sellers(pop.units_sold(past.order_items()))
    lists = {"segment": recall.segment_candidates(past, as_of=SNAPSHOT_DATE), "als": recall.als_candidates(past)}
    return ev.recall_hits(stored(known, "bought_since"), hot, lists)


def ranking_examples(spark: SparkSession, shop_dir: str, split: dt.date = SPLIT_DATE) -> DataFrame:
    """Candidates from before ``split``, labelled by whether the customer ordered the good since."""
    return ranking.ranking_examples(_shop(spark, shop_dir), split, SNAPSHOT_DATE)


def ranked_recall(spark: SparkSession, shop_dir: str, split: dt.date = SPLIT_DATE) -> DataFrame:
    """The merged recall lists, ranked by predicted chance of purchase and stored; returns the stored rows."""
    return ranking.ranked_recall(_shop(spark, shop_dir), work_dir(spark, "ranked_recall"), split, SNAPSHOT_DATE)


def _saved_ranking_model(spark: SparkSession, shop_dir: str):
    """The labelled candidates, and the model fitted on them after a round trip through its file."""
    examples = stored(ranking.labelled_candidates(_shop(spark, shop_dir), SPLIT_DATE, SNAPSHOT_DATE), "ranking_examples")
    path = wh.table_path(work_dir(spark, "lr_model"), ranking.MODEL_NAME)
    rk.save_ranking_model(rk.fit_ranking_model(examples, ranking.SIGNALS), path)
    return examples, rk.load_ranking_model(path)


def lr_model_save(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Coefficients of the stored ranking model."""
    return rk.model_summary(spark, _saved_ranking_model(spark, shop_dir)[1], ranking.SIGNALS)


def lr_model_score(spark: SparkSession, shop_dir: str) -> DataFrame:
    """The labelled candidates scored with the stored ranking model."""
    examples, model = _saved_ranking_model(spark, shop_dir)
    return rk.score_with_model(model, examples, keep=("cust_id", "good_id", "label"))


def company_name_matches(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Employer names as typed, each with the usual name of its company."""
    return names_of_one_company(_shop(spark, shop_dir).customs())


# --- whole runs and checks --------------------------------------------------


def input_validation(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Counts of input rows that would stop or skew the recall jobs."""
    s = _shop(spark, shop_dir)
    return validation_report(s.customs(), s.goods(), s.order_items(), s.action_log())


def action_log_quarantine(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Parses the log, storing good lines and quarantining unusable ones with a reason."""
    return quarantine_log(_shop(spark, shop_dir).action_log(), work_dir(spark, "action_log_quarantine"))


def recall_run(spark: SparkSession, shop_dir: str) -> DataFrame:
    """The full scheduled run; returns the row count of each stored table."""
    return run_schedule(
        _shop(spark, shop_dir), work_dir(spark, "recall_run"), checkpoint_root(spark), as_of=SNAPSHOT_DATE
    )
