WITH short_names(name, short_name) AS (
    VALUES ('bathroomcnt', 'bath'), ('bedroomcnt', 'beds'), ('calculatedfinishedsquarefeet', 'sqft'),
           ('fireplacecnt', 'fireplace'), ('fullbathcnt', 'fullbath'), ('garagecarcnt', 'garage'),
           ('garagetotalsqft', 'garage_sqft'), ('hashottuborspa', 'hottub_spa'), ('lotsizesquarefeet', 'lot_sqft'),
           ('poolcnt', 'pool'), ('pooltypeid10', 'pool_10'), ('pooltypeid2', 'pool_2'), ('pooltypeid7', 'pool_7'),
           ('propertycountylandusecode', 'county_land_code'), ('regionidcity', 'city_id'), ('regionidzip', 'zip'),
           ('unitcnt', 'unit'), ('yearbuilt', 'year_built'), ('structuretaxvaluedollarcnt', 'structure_price'),
           ('taxvaluedollarcnt', 'price'), ('landtaxvaluedollarcnt', 'land_price'), ('taxamount', 'tax_amount')
)
SELECT name, coalesce(short_name, name) AS new_name, pct_rows_missing AS null_share,
       CASE WHEN short_name IN ('fireplace', 'fullbath', 'garage', 'garage_sqft', 'hottub_spa', 'pool', 'pool_10',
                                'pool_2', 'pool_7', 'unit') THEN 'filled'
            WHEN num_rows_missing = n_rows THEN 'empty'
            WHEN name LIKE '%id' THEN 'identifier'
            WHEN pct_rows_missing > 0.25 THEN 'sparse'
            ELSE 'kept' END AS decision
FROM {{acquired_columns}} LEFT JOIN short_names USING (name)
