"""Jobs with an exact SQL statement of their result: (name, job, SQL)."""

from reckon.plans import catalog, datasets, features, histories, linear, streams

EXACT = [
    ("split_latest_ratings", histories.split_latest_ratings, histories.SPLIT_LATEST_SQL),
    ("recent_liked_movies", histories.recent_liked_movies, histories.RECENT_LIKED_SQL),
    ("behavior_dataset", histories.behavior_dataset, histories.BEHAVIOR_DATASET_SQL),
    ("history_samples", histories.history_samples, histories.HISTORY_SAMPLES_SQL),
    ("leave_last_out_split", histories.leave_last_out_split, histories.LEAVE_LAST_OUT_SQL),
    ("user_movie_lists", histories.user_movie_lists, histories.USER_MOVIE_LISTS_SQL),
    ("train_test_split_ratings", histories.train_test_split_ratings, histories.TRAIN_TEST_SPLIT_SQL),
    ("movie_frequency", catalog.movie_frequency, catalog.MOVIE_FREQUENCY_SQL),
    ("top_movies_per_genre", catalog.top_movies_per_genre, catalog.TOP_MOVIES_PER_GENRE_SQL),
    ("genre_vocabulary_encode", catalog.genre_vocabulary_encode, catalog.GENRE_VOCABULARY_ENCODE_SQL),
    ("popularity_recall_at_50", catalog.popularity_recall_at_50, catalog.POPULARITY_RECALL_SQL),
    ("retrieval_dataset", datasets.retrieval_dataset, datasets.RETRIEVAL_DATASET_SQL),
    ("token_dataset", datasets.token_dataset, datasets.TOKEN_DATASET_SQL),
    ("score_pairs", features.score_pairs, features.SCORE_PAIRS_SQL),
    ("normalize_embeddings", features.normalize_embeddings, features.NORMALIZE_EMBEDDINGS_SQL),
    ("in_batch_softmax_loss", features.in_batch_softmax_loss, features.IN_BATCH_SOFTMAX_LOSS_SQL),
    ("inner_product_features", features.inner_product_features, features.INNER_PRODUCT_FEATURES_SQL),
    ("outer_product_features", features.outer_product_features, features.OUTER_PRODUCT_FEATURES_SQL),
    ("bi_interaction_features", features.bi_interaction_features, features.BI_INTERACTION_FEATURES_SQL),
    ("pair_pool_features", features.pair_pool_features, features.PAIR_POOL_FEATURES_SQL),
    ("cross_features", features.cross_features, features.CROSS_FEATURES_SQL),
    ("lookup_sequence_embeddings", features.lookup_sequence_embeddings, features.LOOKUP_SEQUENCE_EMBEDDINGS_SQL),
    ("pool_sequence", features.pool_sequence, features.POOL_SEQUENCE_SQL),
    ("pool_weighted_sequence", features.pool_weighted_sequence, features.POOL_WEIGHTED_SEQUENCE_SQL),
    ("predict_and_evaluate", linear.predict_and_evaluate, linear.PREDICT_AND_EVALUATE_SQL),
    ("ratings_stream_latest", streams.ratings_stream_latest, streams.RATINGS_STREAM_LATEST_SQL),
    ("distinct_profiles", datasets.distinct_profiles, datasets.DISTINCT_PROFILES_SQL),
    ("hashed_histories", histories.hashed_histories, histories.HASHED_HISTORIES_SQL),
    ("exact_holdout_split", histories.exact_holdout_split, histories.EXACT_HOLDOUT_SQL),
    ("assemble_features", features.panel_features, features.PANEL_FEATURES_SQL),
    ("attention_pair_features", features.panel_attention_pairs, features.ATTENTION_PAIRS_SQL),
]
