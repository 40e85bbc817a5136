-- The archive's rows with the cells of their own site's sheet.
SELECT site, run_id, row_pos,
    CASE site
        WHEN 'Agmarknet' THEN [search_term, agmarknet_commodity, agmarknet_variety, agmarknet_max, agmarknet_min,
            agmarknet_modal, site]
        WHEN 'BigBasket' THEN [search_term, bigbasket_title, bigbasket_price, bigbasket_original_price,
            bigbasket_discount, bigbasket_pack_size, bigbasket_dropdown_prices, site]
        WHEN 'DMart' THEN [search_term, dmart_title, dmart_mrp, dmart_price, dmart_offer, dmart_dropdown_options, site]
        WHEN 'Hyperpure' THEN [search_term, hyperpure_product_title, hyperpure_price, hyperpure_category,
            hyperpure_supersaver_information, site]
        WHEN 'JioMart' THEN [search_term, jiomart_title, jiomart_offer, jiomart_price, jiomart_real_price, site]
    END AS cells
FROM master_archive WHERE cells IS NOT NULL
