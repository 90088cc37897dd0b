SELECT site, category, item_pos, n_images, card_html FROM {{render_product_cards}} WHERE size_html IS NULL
