"""Reference SQL for each named query that can be expressed in SQL."""

from cotally.plans import (
    items,
    items_sql,
    links,
    links_sql,
    ratings,
    ratings_sql,
    recommendations,
    recommendations_sql,
    tweets,
    tweets_sql,
    vectors,
    vectors_sql,
    words,
    words_sql,
)

REFERENCE_SQL = {
    words.top_common_words: words_sql.TOP_COMMON_WORDS,
    words.common_words_folded: words_sql.COMMON_WORDS_FOLDED,
    words.common_words_all_corpora: words_sql.COMMON_WORDS_ALL_CORPORA,
    words.common_words_every_pair: words_sql.COMMON_WORDS_EVERY_PAIR,
    words.common_words_by_language: words_sql.COMMON_WORDS_BY_LANGUAGE,
    words.top_words_per_corpus: words_sql.TOP_WORDS_PER_CORPUS,
    words.words_in_one_corpus_only: words_sql.WORDS_IN_ONE_CORPUS_ONLY,
    words.corpus_overlap: words_sql.CORPUS_OVERLAP,
    words.stopword_hits: words_sql.STOPWORD_HITS,
    words.shared_words_from_saved_counts: words_sql.SHARED_WORDS,
    words.word_counts_merge: words_sql.WORD_COUNTS_BEFORE_AND_AFTER,
    words.stream_common_words: words_sql.TOP_COMMON_WORDS,
    ratings.user_vectors: ratings_sql.USER_VECTORS,
    ratings.user_baskets: ratings_sql.USER_BASKETS,
    ratings.ratings_profile: ratings_sql.RATINGS_PROFILE,
    ratings.ratings_ingest: ratings_sql.PARSED_RATING_LINES,
    ratings.user_vectors_upsert: ratings_sql.UPSERTED_RATINGS,
    ratings.stream_ratings_ingest: ratings_sql.ACCEPTED_RATING_LINES,
    ratings.stream_latest_ratings: ratings_sql.CURRENT_RATINGS,
    items.item_cooccurrence: items_sql.ITEM_COOCCURRENCE,
    items.cooccurring_items: items_sql.COOCCURRING_ITEMS,
    items.also_rated_items: items_sql.ALSO_RATED_ITEMS,
    items.cooccurrence_recent_items: items_sql.COOCCURRENCE_RECENT_ITEMS,
    items.item_pair_lift: items_sql.ITEM_PAIR_LIFT,
    items.item_cosine_neighbours: items_sql.ITEM_COSINE_NEIGHBOURS,
    items.frequent_item_sets: items_sql.FREQUENT_ITEM_SETS,
    items.parts_ordered_together: items_sql.PARTS_ORDERED_TOGETHER,
    items.cooccurrence_merge: items_sql.COOCCURRENCE_BEFORE_AND_AFTER,
    items.erase_users_job: items_sql.COOCCURRENCE_WITHOUT_TARGETS,
    items.stream_cooccurrence: items_sql.ITEM_COOCCURRENCE,
    items.item_graph_components: items_sql.ITEM_GRAPH_COMPONENTS,
    items.item_pagerank: items_sql.ITEM_PAGERANK,
    recommendations.recommend_top_n: recommendations_sql.TOP_TEN,
    recommendations.recommend_nonzero_scores: recommendations_sql.NONZERO_SCORES,
    recommendations.recommend_target_users: recommendations_sql.ALL_SCORES_OF_TARGETS,
    recommendations.recommend_with_fallback: recommendations_sql.TOP_TEN_WITH_FALLBACK,
    recommendations.recommend_from_similar_users: recommendations_sql.TOP_TEN_FROM_SIMILAR_USERS,
    recommendations.random_walk_recommendations: recommendations_sql.TOP_TEN_BY_RANDOM_WALK,
    recommendations.recommendation_reasons: recommendations_sql.RECOMMENDATION_REASONS,
    recommendations.item_audiences: recommendations_sql.ITEM_AUDIENCES,
    recommendations.recommendation_exposure: recommendations_sql.RECOMMENDATION_EXPOSURE,
    recommendations.recommender_backtest: recommendations_sql.BACKTEST,
    recommendations.predict_new_ratings: recommendations_sql.PREDICTED_RATINGS,
    recommendations.score_from_saved_matrix: recommendations_sql.TOP_TEN_FROM_EARLIER_MATRIX,
    recommendations.recommendation_changes_job: recommendations_sql.TOP_TEN_CHANGES,
    recommendations.stream_recommendations: recommendations_sql.TOP_TEN_OF_TARGETS,
    tweets.tweets_ingest: tweets_sql.PARSED_TWEET_LINES,
    tweets.tweet_tokens: tweets_sql.TWEET_TOKENS,
    tweets.tweet_embeddings: tweets_sql.TWEET_EMBEDDINGS,
    tweets.cluster_top_words: tweets_sql.CLUSTER_TOP_WORDS,
    tweets.cluster_typical_tweets: tweets_sql.CLUSTER_TYPICAL_TWEETS,
    tweets.cluster_trends: tweets_sql.CLUSTER_TRENDS,
    tweets.word_neighbours: tweets_sql.WORD_NEIGHBOURS,
    tweets.tweet_word_pairs: tweets_sql.TWEET_WORD_PAIRS,
    tweets.hashtag_recommendations: tweets_sql.HASHTAG_RECOMMENDATIONS,
    tweets.stream_daily_top_words: tweets_sql.DAILY_TOP_WORDS,
    tweets.stream_tweet_clusters: tweets_sql.TWEET_CLUSTERS,
    vectors.cluster_assignments: vectors_sql.CLUSTER_ASSIGNMENTS,
    vectors.cluster_summary: vectors_sql.CLUSTER_SUMMARY,
    vectors.kmeans_from_given_centres: vectors_sql.REFINED_CENTRES,
    vectors.silhouette_per_vector: vectors_sql.SILHOUETTE_PER_VECTOR,
    vectors.silhouette_of_labels: vectors_sql.SILHOUETTE_OF_LABELS,
    vectors.stream_kmeans: vectors_sql.CENTRES_AFTER_ALL_BATCHES,
    links.page_links: links_sql.PAGE_LINKS,
    links.link_manifest_job: links_sql.LINK_MANIFEST,
    links.link_changes: links_sql.LINK_CHANGES,
    links.file_name_collisions: links_sql.FILE_NAME_COLLISIONS,
    links.download_list_upsert: links_sql.DOWNLOAD_LIST,
    links.stream_new_links: links_sql.DOWNLOAD_QUEUE,
}
