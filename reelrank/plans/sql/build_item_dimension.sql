-- Title table: catalog columns unchanged.
SELECT anime_id, anime_url, title, main_pic FROM titles
