"""Common given and family names, by which persons are found in texts.

Given names that are mostly other words, such as Will, May or Hope, are left out.
"""

#: Given names by script and gender; a surrogate comes from the same list, so no name is in two.
GIVEN_NAMES = {
    ("latin", "f"): (
        "Abigail Ada Adela Adelaide Adele Adriana Agatha Agnes Agnieszka Aicha Aisha Alba Alejandra Alessandra "
        "Alexandra Alexis Alice Alicia Alina Aline Alison Allison Alma Amalia Amanda Amber Amelia Amelie Amina Amira "
        "Amy Amélie Ana Anastasia Andrea Angela Angelica Angelina Angélique Anita Anja Anke Ann Anna Annabelle Anne "
        "Annette Annie Annika Antje Antonia Anya Ariana Ariane Arlene Ashley Astrid Audrey Aurora Aurélie Ava Ayse Ayşe "
        "Barbara Beate Beatrice Beatriz Becky Belinda Bernadette Bernice Bertha Beth Bethany Betty Beverly Bianca "
        "Birgit Blanca Bonnie Brenda Brianna Bridget Brigitte Britta Brittany Brooke Camila Camilla Camille Candice "
        "Carina Carla Carmen Carol Carole Carolina Caroline Carolyn Carrie Cassandra Catalina Caterina Catherine Cathy "
        "Cecile Cecilia Celeste Celia Celine Chantal Charlene Charlotte Cheryl Chiara Chloe Chloé Christa Christel "
        "Christelle Christiane Christina Christine Cindy Claire Clara Clarissa Claudia Claudine Colette Colleen "
        "Concepción Connie Consuelo Corinna Corinne Cornelia Courtney Cristina Crystal Cynthia Cécile Céline Dagmar "
        "Daniela Danielle Daphne Darlene Deborah Debra Deirdre Delphine Denise Diana Diane Dolores Dominique Donna Dora "
        "Doris Dorothea Dorothy Ebony Edith Edna Eileen Elaine Eleanor Elena Eleonora Elisa Elisabeth Elise Eliza "
        "Elizabeth Elke Ellen Elodie Eloise Elsa Elsie Elvira Emilia Emilie Emily Emma Encarnación Erica Erika Erin "
        "Esmeralda Esperanza Estelle Esther Ethel Eugenia Eva Eve Evelyn Fabienne Fatima Fatma Felicia Felicity "
        "Fernanda Fiona Flora Franca Frances Francesca Franziska Françoise Frieda Gabriela Gabriele Gabriella Gabrielle "
        "Gail Galina Geneviève Geraldine Gerda Gertrud Gertrude Gina Giovanna Gisela Giulia Gladys Glenda Gloria Grace "
        "Greta Gretchen Guadalupe Gudrun Gwen Gwendolyn Hanna Hannah Hannelore Harriet Hazel Heather Heidi Heike Helen "
        "Helena Helene Helga Henrietta Hilary Hilda Hildegard Holly Hélène Ida Ilona Ilse Imani Ines Inge Ingeborg "
        "Ingrid Inès Irene Irina Iris Irma Isabel Isabella Isabelle Ivana Jacqueline Jana Jane Janet Janice Janine "
        "Jasmin Jasmine Jean Jeanette Jeanne Jenna Jennifer Jenny Jessica Jill Joan Joana Joanna Joanne Jocelyn Johanna "
        "Josefa Josefina Josephine Joyce Juana Judith Judy Julia Juliana Julie Juliet Juliette Justine Jutta Kaitlyn "
        "Karen Karin Karina Karla Katarina Kate Katharina Katherine Kathleen Kathryn Kathy Katie Katja Katrin Kayla "
        "Kelly Kerstin Kimberly Kirsten Kristen Kristin Kristina Lara Larissa Latoya Laura Laure Lauren Laurence Lea "
        "Leah Leila Lena Leonie Leonor Leslie Leticia Lidia Liliana Lillian Lily Linda Lindsay Lisa Liselotte Lois "
        "Lorena Loretta Lori Lorraine Louise Lucia Lucie Lucille Lucinda Lucy Lucía Luisa Lydia Lynn Léa Mabel "
        "Madeleine Madeline Magdalena Maggie Maite Malgorzata Mandy Manon Manuela Marcela Marcia Margaret Margarete "
        "Margarita Margot Marguerite Maria Mariah Mariam Marian Mariana Marianne Marie Marilyn Marina Marion Marisa "
        "Marisol Marjorie Marlene Marta Martha Martina Martine Mary Maryam María Mathilde Maureen Maxine Małgorzata "
        "Megan Meike Melanie Melinda Melissa Mercedes Meredith Mia Michaela Michele Michelle Mildred Mina Miranda "
        "Miriam Moira Molly Monica Monika Monique Muriel Myriam Mélanie Mónica Nadia Nadine Nancy Naomi Natalia Natalie "
        "Natasha Nathalie Nicola Nicole Nina Noemi Nora Norma Océane Odette Olga Olivia Ophelia Pamela Paola Patricia "
        "Patrizia Paula Paulina Pauline Peggy Penelope Petra Phoebe Phyllis Pilar Priscilla Priya Rachel Ramona Raquel "
        "Rebecca Regina Renata Renate Renée Rhonda Rita Roberta Rocío Romina Rosa Rosalie Rosalind Rosario Rose "
        "Roseanne Rosemary Roxanne Ruth Sabine Sabrina Sally Samantha Samira Sandra Sandrine Sara Sarah Saskia Selena "
        "Selina Shannon Sharon Sheila Shelley Sherry Shirley Sibylle Sigrid Silke Silvia Simone Sinead Sofia Sofía "
        "Solange Sonia Sonja Sophia Sophie Stacey Stacy Stefanie Stella Stephanie Stéphanie Sue Susan Susana Susanna "
        "Susanne Suzanne Svenja Svetlana Sybil Sylvia Sylvie Séverine Tabitha Tamara Tamika Tammy Tania Tanja Tanya "
        "Tara Tatiana Teresa Thea Thelma Theresa Thérèse Tiffany Tina Tracy Trudy Ulrike Ursula Ute Valentina Valeria "
        "Valerie Valérie Vanessa Vera Verena Veronica Veronika Verónica Vicky Victoria Viktoria Violeta Virginie Vivian "
        "Viviane Véronique Waltraud Wanda Wendy Whitney Wilhelmina Wilma Ximena Yasmin Yolanda Yvette Yvonne Zainab Zoe "
        "Zoé Élise Élodie Émilie"),
    ("latin", "m"): (
        "Aaron Abdul Abdullah Abel Abraham Achim Adalbert Adam Adolfo Adrian Adrien Ahmad Ahmed Alain Alan Albert "
        "Alberto Albrecht Alejandro Alessandro Alex Alexander Alexandre Alfonso Alfred Alfredo Ali Alistair Allan Allen "
        "Alois Alvaro Alvin Amir Anatole Anders Andre Andreas Andres Andrew André Andrés Andy Angelo Angus Anthony "
        "Antoine Anton Antonio Armand Armando Armin Arnaud Arne Arnold Arthur Arturo Axel Baptiste Barry Bartholomew "
        "Bastian Beau Ben Benedikt Benito Benjamin Benoît Bernard Bernardo Bernd Bernhard Bernie Bert Bertram Bertrand "
        "Bill Billy Björn Bob Bobby Boris Brad Bradley Brandon Brendan Brent Brett Brian Bruce Bruno Bryan Byron Caleb "
        "Calvin Cameron Carl Carlo Carlos Carsten Cecil Cedric Cesar Chad Charles Charlie Chris Christoph Christophe "
        "Christopher Clarence Claude Claus Clayton Clemens Clifford Clinton Clive Clyde Clément Colin Connor Conrad "
        "Corey Cornelius Craig Cristian Curtis Cyril Cédric César Damian Damien Dan Daniel Danny Dario Darrell Darren "
        "Darryl Darío Dave David Declan Denis Dennis Derek Desmond Detlef Didier Diego Dieter Dietmar Dietrich Dirk "
        "Dmitri Domingo Dominic Dominik Donald Douglas Duncan Dustin Dwayne Dwight Dylan Eberhard Eckhard Eddie Edgar "
        "Edmund Eduardo Edward Edwin Egon Elias Elijah Elliot Elmar Emanuel Emil Emile Emilio Emmanuel Enrico Enrique "
        "Eric Erich Erik Ernest Ernesto Ernst Erwin Esteban Estéban Ethan Etienne Eugen Eugene Eugenio Evan Ewald "
        "Fabian Fabien Fabio Fabrice Federico Felipe Felix Ferdinand Fernando Filip Filippo Florian Francesco Francis "
        "Francisco Franck Frank Franklin Franz François Fred Freddy Frederic Frederick Friedrich Fritz Frédéric Félix "
        "Gabriel Gareth Garry Gary Gaspard Gavin Geoffrey Georg George Georges Gerald Gerard Gerardo Gerd Gerhard "
        "Gerhart Gert Gideon Gilbert Gilberto Gilles Giorgio Giovanni Giuseppe Glenn Gonzalo Gordon Graham Greg Gregor "
        "Gregory Grégory Guido Guillaume Guillermo Gunther Gustav Gustavo Gérard Günter Günther Hamza Hannes Hans "
        "Harald Harold Harry Hartmut Harvey Hassan Hector Heiko Heiner Heinrich Heinz Helmut Hendrik Henri Henrik Henry "
        "Herbert Heribert Herman Hermann Hervé Hiroshi Holger Horace Horst Howard Hubert Hugh Hugo Hussein Héctor Ian "
        "Ibrahim Ignacio Igor Imran Ingo Isaac Isaiah Ismael Ivan Iván Jack Jacob Jacques Jaime Jakob Jamal James Jamie "
        "Jan Jared Jason Javier Jay Jeff Jeffrey Jens Jeremy Jerome Jerry Jesse Jesús Jim Jimmy Joachim Joaquín Jochen "
        "Joe Joel Johann Johannes John Johnny Jon Jonas Jonathan Jorge Jose Josef Joseph Joshua Josué José Joël Juan "
        "Juergen Jules Julian Julien Julio Julius Justin Jérémy Jérôme Jörg Jürgen Kai Karl Karsten Keith Ken Kenji "
        "Kenneth Kevin Kilian Kirk Klaus Knut Konrad Kurt Kyle Lars Laurent Lawrence Lee Leif Leo Leon Leonard Leonardo "
        "Leopold Leroy Lewis Liam Lionel Lloyd Logan Lorenzo Lothar Lou Louis Loïc Luc Luca Lucas Luciano Ludovic "
        "Ludwig Luigi Luis Lukas Luke Luther Lutz Léon Maik Malcolm Manfred Manuel Marc Marcel Marcello Marco Marcos "
        "Marcus Mario Marius Mark Markus Marlon Martin Martín Marvin Massimo Mateo Mathias Mathieu Mats Matt Matteo "
        "Matthew Matthias Matthieu Maurice Mauricio Max Maxime Maximilian Mehmet Melvin Michael Michal Michał Michel "
        "Miguel Mike Mikhail Milan Milton Mirko Mitchell Mohamed Mohammad Mohammed Moritz Morris Moses Muhammad Murray "
        "Mustafa Nathan Nathaniel Neil Nelson Nicholas Nick Nico Nicolas Nicolás Niels Nigel Nikolai Nikolaus Nils Noah "
        "Noel Norbert Norman Noël Octavio Olaf Oleg Oliver Olivier Omar Oscar Oskar Oswald Othmar Otto Owen Pablo Paolo "
        "Pascal Patrick Paul Pedro Per Percy Peter Philip Philipp Philippe Phillip Pierre Pietro Quentin Rafael Rainer "
        "Raj Rajesh Ralf Ralph Ramon Ramón Randall Randy Raphael Raphaël Raul Raymond Raúl Reginald Reiner Reinhard "
        "Reinhold Rene René Ricardo Richard Rick Ricky Rob Robert Roberto Robin Rodney Rodolfo Rodrigo Roger Roland "
        "Rolf Romain Roman Ron Ronald Ronnie Rory Ross Roy Ruben Rubén Rudolf Rudolph Rupert Russell Ryan Rémi Rémy "
        "Rüdiger Salvador Sam Samuel Sanjay Santiago Scott Sean Sebastian Sebastián Serge Sergei Sergio Seth Shane "
        "Shaun Shawn Siegfried Sigmund Silvio Simon Spencer Stanislaus Stanley Stefan Stefano Steffen Stephan Stephen "
        "Steve Steven Stuart Stéphane Sven Sylvain Sylvester Sébastien Sönke Ted Terence Terry Theo Theodor Theodore "
        "Thibault Thierry Thilo Thomas Thorsten Théo Tim Timo Timothy Tobias Todd Tom Tommy Tomás Tony Torsten Travis "
        "Trevor Tristan Troy Tyler Tyrone Udo Ulrich Uwe Valentin Vernon Vicente Victor Viktor Vincent Vincenzo "
        "Vladimir Volker Víctor Wade Walter Warren Wayne Werner Wesley Wilfred Wilfried Wilhelm William Willy Winfried "
        "Winston Wolfgang Wolfram Xavier Yann Yannick Youssef Yuri Yusuf Yves Zachary Álvaro Ángel Émile Étienne Óscar"),
    ("cyrillic", "f"): (
        "Александра Алина Алиса Алла Анастасия Ангелина Анна Антонина Арина Валентина Валерия Варвара Вера Вероника "
        "Виктория Галина Дарья Диана Евгения Екатерина Елена Елизавета Жанна Зинаида Зоя Инна Ирина Карина Кира Клавдия "
        "Кристина Ксения Лариса Лидия Людмила Маргарита Марина Мария Надежда Наталия Наталья Нина Оксана Олеся Ольга "
        "Полина Раиса Светлана София Софья Тамара Татьяна Ульяна Юлия Яна"),
    ("cyrillic", "m"): (
        "Александр Алексей Анатолий Андрей Антон Аркадий Арсений Артур Артём Богдан Борис Вадим Валентин Валерий "
        "Василий Виктор Виталий Владимир Владислав Вячеслав Геннадий Георгий Глеб Григорий Даниил Денис Дмитрий Евгений "
        "Егор Иван Игорь Илья Кирилл Константин Лев Леонид Максим Матвей Михаил Никита Николай Олег Павел Пётр Роман "
        "Руслан Семён Сергей Станислав Степан Тимофей Фёдор Юрий Яков Ярослав"),
}

#: Family names that count after an initial or another family name.
FAMILY_NAMES = frozenset((
    "Adams Aguilar Allen Alvarez Andersen Anderson Andersson Bailey Barnes Bauer Baumann Becker Bennett Bernard "
    "Bertrand Bianchi Bonnet Boucher Brooks Bryant Butler Campbell Carter Castillo Castro Chavez Chen Clark Clarke "
    "Clinton Coleman Collins Colombo Cooper Cox Cruz Davies Davis Delgado Diaz Dubois Dupont Durand Díaz Edwards "
    "Esposito Evans Fernandez Fernández Ferrari Fischer Flores Ford Fournier Fuchs Garcia García Garnier Girard Gomez "
    "Gonzalez González Graham Griffin Gupta Gutiérrez Gómez Hamilton Hansen Harris Harrison Hartmann Hayes Henderson "
    "Hernandez Hernández Herrera Hoffmann Hofmann Howard Huber Hughes Ivanov Jackson Jansen Jenkins Jensen Jiménez "
    "Johansson Johnson Jones Kaiser Kaufmann Kelly Kennedy Khan Kim Koch Kovács Kowalski Kumar Lambert Larsen Lefebvre "
    "Leroy Lewis Lopez López Marquez Martin Martinez Martínez Mayer McDonald Medina Meier Mendoza Mercier Meyer Miller "
    "Mitchell Moore Morales Moreau Morel Moreno Morgan Morris Muller Murphy Muñoz Myers Márquez Müller Neumann Nguyen "
    "Nielsen Novak O'Brien O'Connor O'Neill Olsen Ortega Ortiz Owens Parker Patel Patterson Pereira Perez Perry "
    "Petersen Peterson Petrov Phillips Powell Pérez Ramirez Ramos Ramírez Reed Reyes Reynolds Ricci Richter Rivera "
    "Roberts Robinson Rodriguez Rodríguez Rogers Romano Romero Rossi Rousseau Roux Ruiz Russo Sanchez Sanders Santos "
    "Schmid Schmidt Schmitt Schneider Schröder Schulz Schulze Schumacher Schäfer Silva Simmons Singh Smirnov Smith "
    "Sullivan Suárez Sánchez Taylor Thompson Torres Turner Vargas Vogel Vásquez Vázquez Wagner Walker Wallace Wang "
    "Washington Watson Weber Weiss Werner Williams Wilson Winkler Wolf Wright Zhang Zimmermann Álvarez Васильев "
    "Васильева Волков Волкова Иванов Иванова Кузнецов Кузнецова Михайлов Морозов Морозова Новиков Новикова Петров "
    "Петрова Попов Попова Смирнов Смирнова Соколов Соколова Фёдоров").split())
