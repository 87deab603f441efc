SELECT id, post_id, coalesce(title, '') AS title, coalesce(subtitle, '') AS subtitle, metadata FROM staged_posts
