${film_text_sync}
