SELECT ratings.*, features.*,
       (SELECT count(*) FROM film WHERE film.rating = ratings.rating AND list_contains(special_features, feature))
           AS films
FROM (VALUES ('G', 1), ('PG', 2), ('PG-13', 3), ('R', 4), ('NC-17', 5)) ratings (rating, rating_ordinal),
     (VALUES ('Trailers', 1), ('Commentaries', 2), ('Deleted Scenes', 3), ('Behind the Scenes', 4))
         features (feature, feature_ordinal)
ORDER BY rating_ordinal, feature_ordinal
