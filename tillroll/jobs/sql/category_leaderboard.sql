SELECT row_number() OVER (ORDER BY quantity_growth_pct DESC NULLS LAST, category)::INT AS rank_no,
    category, quantity_growth_pct,
    if(leader > 0 AND quantity_growth_pct IS NOT NULL, greatest(100 * quantity_growth_pct / leader, 8), 8)
        AS bar_pct
FROM (SELECT *, max(quantity_growth_pct) OVER () AS leader FROM category_periods)
